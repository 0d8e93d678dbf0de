-- Played matches numbered in (match_date, match_id) order.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT row_number() OVER (ORDER BY match_date, match_id) AS row_no, match_id, match_date, home_team, away_team,
       home_score, away_score
FROM h
