-- Brute force over each match's five latest strictly earlier meetings of the same pair.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
p AS (SELECT t.match_id, t.home_team AS cur_home, e.home_team, e.away_team, e.home_score, e.away_score,
             row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
      FROM h t JOIN h e ON e.match_date < t.match_date
       AND ((e.home_team = t.home_team AND e.away_team = t.away_team)
         OR (e.home_team = t.away_team AND e.away_team = t.home_team)))
SELECT h.match_id, CAST(count(p.rn) AS INT) AS h2h_meetings,
       CAST(coalesce(sum(CASE
            WHEN p.rn IS NULL THEN 0
            WHEN p.home_score = p.away_score THEN 0
            WHEN (p.home_score > p.away_score) = (p.home_team = h.home_team) THEN 3 ELSE -3 END), 0) AS INT) AS h2h_points_diff,
       CAST(coalesce(sum(CASE
            WHEN p.rn IS NULL THEN 0
            WHEN p.home_score > p.away_score THEN 3
            WHEN p.home_score < p.away_score THEN -3
            WHEN p.home_team = h.home_team THEN 1 ELSE -1 END), 0) AS INT) AS h2h_points_diff_host
FROM h LEFT JOIN p ON p.match_id = h.match_id AND p.rn <= 5
GROUP BY h.match_id
