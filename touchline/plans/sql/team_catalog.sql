-- Distinct team names with match counts, date span and ranked flag.
WITH m AS (SELECT DISTINCT * FROM match_results),
s AS (SELECT match_id, match_date, home_team AS team FROM m UNION ALL SELECT match_id, match_date, away_team FROM m)
SELECT team, count(DISTINCT match_id) AS n_matches, min(match_date) AS first_date, max(match_date) AS last_date,
       team IN (SELECT team_name FROM rank_snapshots) AS ranked
FROM s WHERE team IS NOT NULL GROUP BY team
