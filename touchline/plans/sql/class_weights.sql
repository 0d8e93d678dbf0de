-- Class counts of the flagship rows (played, both as-of ranks present).
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
rk AS (SELECT team_name, rank_date, rank FROM rank_snapshots
       QUALIFY row_number() OVER (PARTITION BY team_name, rank_date ORDER BY snapshot_id DESC) = 1),
r AS (SELECT h.*, hr.rank AS hrank, ar.rank AS arank FROM h
      ASOF LEFT JOIN rk hr ON hr.team_name = h.home_team AND h.match_date > hr.rank_date
      ASOF LEFT JOIN rk ar ON ar.team_name = h.away_team AND h.match_date > ar.rank_date),
f AS (SELECT CASE WHEN home_score > away_score THEN 1 WHEN home_score = away_score THEN 0 ELSE 2 END AS result
      FROM r WHERE hrank IS NOT NULL AND arank IS NOT NULL),
c AS (SELECT CAST(result AS INT) AS result, count(*) AS n FROM f GROUP BY result),
t AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE result = 1) AS hw, sum(n) FILTER (WHERE result = 0) AS dr FROM c)
SELECT result, n, n / total AS share, total / (3.0 * n) AS balanced_weight,
       CASE WHEN dr > 0 THEN hw / dr END AS draw_ratio
FROM c, t
