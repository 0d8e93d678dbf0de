-- Outcome in every encoding; null when a score is missing.
WITH m AS (SELECT DISTINCT match_id, home_score, away_score FROM match_results),
o AS (SELECT match_id, CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
                            WHEN home_score > away_score THEN 'home' WHEN home_score = away_score THEN 'draw'
                            ELSE 'away' END AS outcome FROM m)
SELECT match_id, outcome,
       CASE outcome WHEN 'home' THEN 'HomeWin' WHEN 'draw' THEN 'Draw' WHEN 'away' THEN 'AwayWin' END AS text_label,
       CAST(CASE outcome WHEN 'home' THEN 1 WHEN 'draw' THEN 0 WHEN 'away' THEN 2 END AS INT) AS tree_label,
       CAST(CASE outcome WHEN 'home' THEN 0 WHEN 'draw' THEN 1 WHEN 'away' THEN 2 END AS INT) AS neural_label,
       CASE outcome WHEN 'home' THEN '1' WHEN 'draw' THEN 'N' WHEN 'away' THEN '2' END AS account_label
FROM o
