-- Two team rows per played match.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
a AS (SELECT match_id, true AS is_home, match_date, home_team AS team, away_team AS opponent,
             home_score AS goals_for, away_score AS goals_against FROM h
      UNION ALL
      SELECT match_id, false, match_date, away_team, home_team, away_score, home_score FROM h)
SELECT *, CASE WHEN goals_for > goals_against THEN 'win' WHEN goals_for = goals_against THEN 'draw' ELSE 'loss' END AS outcome,
       CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INT) AS points
FROM a
