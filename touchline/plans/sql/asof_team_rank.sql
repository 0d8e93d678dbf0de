-- Each side's rank from its latest snapshot strictly before the match date (DuckDB ASOF JOIN).
WITH m AS (SELECT DISTINCT match_id, match_date, home_team, away_team FROM match_results),
rk AS (SELECT team_name, rank_date, rank FROM rank_snapshots
       QUALIFY row_number() OVER (PARTITION BY team_name, rank_date ORDER BY snapshot_id DESC) = 1)
SELECT m.match_id, m.match_date, m.home_team, m.away_team,
       h.rank AS home_rank, h.rank_date AS home_rank_date, a.rank AS away_rank, a.rank_date AS away_rank_date
FROM m
ASOF LEFT JOIN rk h ON h.team_name = m.home_team AND m.match_date > h.rank_date
ASOF LEFT JOIN rk a ON a.team_name = m.away_team AND m.match_date > a.rank_date
