-- Per-match model targets over played matches.
SELECT DISTINCT match_id,
       CAST(home_score = away_score AS INT) AS is_draw,
       CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' END AS winner,
       CAST(home_score - away_score AS INT) AS goal_diff,
       CAST(CASE WHEN neutral THEN 1 ELSE 0 END AS INT) AS is_neutral
FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL
