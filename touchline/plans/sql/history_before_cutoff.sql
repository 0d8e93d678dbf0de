-- Played history from 1990 and strictly before 2026-01-01.
SELECT DISTINCT * FROM match_results
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  AND match_date >= DATE '1990-01-01' AND match_date < DATE '2026-01-01'
