-- Correlated counts over all earlier meetings in (match_date, match_id) order.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT t.match_id,
  CAST((SELECT count(*) FROM h e WHERE (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id < t.match_id))
     AND ((e.home_team = t.home_team AND e.away_team = t.away_team AND e.home_score > e.away_score)
       OR (e.home_team = t.away_team AND e.away_team = t.home_team AND e.away_score > e.home_score))) AS INT) AS home_h2h_wins,
  CAST((SELECT count(*) FROM h e WHERE (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id < t.match_id))
     AND ((e.home_team = t.away_team AND e.away_team = t.home_team AND e.home_score > e.away_score)
       OR (e.home_team = t.home_team AND e.away_team = t.away_team AND e.away_score > e.home_score))) AS INT) AS away_h2h_wins
FROM h t
