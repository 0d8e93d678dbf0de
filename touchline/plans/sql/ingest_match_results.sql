-- Clean matches: one row per match_id, played flag and outcome name.
SELECT DISTINCT match_id, match_date, home_team, away_team, home_score, away_score, tournament, neutral,
       (home_score IS NOT NULL AND away_score IS NOT NULL) AS played,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
            WHEN home_score > away_score THEN 'home'
            WHEN home_score = away_score THEN 'draw' ELSE 'away' END AS outcome
FROM match_results
