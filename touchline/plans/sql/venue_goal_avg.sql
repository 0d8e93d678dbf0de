-- Brute force over each side's earlier matches in the same venue role.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
hp AS (SELECT t.match_id, e.home_score AS g, e.match_id = t.match_id AS cur,
              row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
       FROM h t JOIN h e ON e.home_team = t.home_team
        AND (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id <= t.match_id))),
ap AS (SELECT t.match_id, e.away_score AS g, e.match_id = t.match_id AS cur,
              row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
       FROM h t JOIN h e ON e.away_team = t.away_team
        AND (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id <= t.match_id)))
SELECT h.match_id,
  coalesce((SELECT avg(g) FROM hp WHERE hp.match_id = h.match_id AND rn BETWEEN 2 AND 6), 0.0) AS home_avg_goals,
  coalesce((SELECT avg(g) FROM ap WHERE ap.match_id = h.match_id AND rn BETWEEN 2 AND 6), 0.0) AS away_avg_goals,
  (SELECT avg(g) FROM hp WHERE hp.match_id = h.match_id AND rn <= 5) AS home_avg_goals_incl,
  (SELECT avg(g) FROM ap WHERE ap.match_id = h.match_id AND rn <= 5) AS away_avg_goals_incl
FROM h
