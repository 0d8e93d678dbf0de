-- Weighted history: linear recency coefficient by year from 1990.
WITH h AS (SELECT DISTINCT * FROM match_results
           WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND match_date >= DATE '1990-01-01'),
mx AS (SELECT max(year(match_date)) AS y FROM h)
SELECT match_id, match_date, home_team, away_team, home_score, away_score,
       CASE WHEN home_score > away_score THEN 'HomeWin' WHEN home_score = away_score THEN 'Draw' ELSE 'AwayWin' END AS resultat,
       CASE WHEN mx.y = 1990 THEN 1.0 ELSE (year(match_date) - 1990) / (mx.y - 1990) END AS coefficient
FROM h, mx
