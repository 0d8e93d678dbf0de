-- Alphabetical ids over teams of played matches; -1 for the rest.
WITH m AS (SELECT DISTINCT * FROM match_results),
v AS (SELECT team, CAST(row_number() OVER (ORDER BY team) - 1 AS INT) AS team_id
      FROM (SELECT home_team AS team FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
            UNION SELECT away_team FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL)),
n AS (SELECT home_team AS team FROM m UNION SELECT away_team FROM m)
SELECT n.team, CAST(coalesce(v.team_id, -1) AS INT) AS team_id, v.team_id IS NOT NULL AS in_history
FROM n LEFT JOIN v USING (team) WHERE n.team IS NOT NULL
