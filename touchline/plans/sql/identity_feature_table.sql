-- Team ids, leak-free venue goal averages, recency weight and labels (brute force).
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
v AS (SELECT team, CAST(row_number() OVER (ORDER BY team) - 1 AS INT) AS team_id
      FROM (SELECT home_team AS team FROM h UNION SELECT away_team FROM h)),
mx AS (SELECT max(year(match_date)) AS y FROM h),
hp AS (SELECT t.match_id, e.home_score AS g,
              row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
       FROM h t JOIN h e ON e.home_team = t.home_team
        AND (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id < t.match_id))),
ap AS (SELECT t.match_id, e.away_score AS g,
              row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
       FROM h t JOIN h e ON e.away_team = t.away_team
        AND (e.match_date < t.match_date OR (e.match_date = t.match_date AND e.match_id < t.match_id))),
hv AS (SELECT match_id, avg(g) AS g FROM hp WHERE rn <= 5 GROUP BY match_id),
av AS (SELECT match_id, avg(g) AS g FROM ap WHERE rn <= 5 GROUP BY match_id)
SELECT h.match_id, vh.team_id AS home_id, va.team_id AS away_id,
       coalesce(hv.g, 0.0) AS home_venue_avg, coalesce(av.g, 0.0) AS away_venue_avg,
       CASE WHEN mx.y = 1990 THEN 1.0 ELSE (year(h.match_date) - 1990) / (mx.y - 1990) END AS weight,
       CAST(h.home_score - h.away_score AS INT) AS goal_diff,
       CAST(CASE WHEN h.home_score > h.away_score THEN 0 WHEN h.home_score = h.away_score THEN 1 ELSE 2 END AS INT) AS result
FROM h CROSS JOIN mx
JOIN v vh ON vh.team = h.home_team JOIN v va ON va.team = h.away_team
LEFT JOIN hv ON hv.match_id = h.match_id LEFT JOIN av ON av.match_id = h.match_id
