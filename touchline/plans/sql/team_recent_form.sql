-- Brute force: every earlier appearance of the team, ranked newest first, the first five kept.
WITH h AS (SELECT DISTINCT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
a AS (SELECT match_id, match_date, true AS is_home, home_team AS team, home_score AS gf, away_score AS ga FROM h
      UNION ALL SELECT match_id, match_date, false, away_team, away_score, home_score FROM h),
p AS (SELECT t.match_id, t.is_home, e.gf, e.ga,
             row_number() OVER (PARTITION BY t.match_id, t.is_home ORDER BY e.match_date DESC, e.match_id DESC) AS rn
      FROM a t JOIN a e ON e.team = t.team AND e.match_date < t.match_date)
SELECT a.match_id, a.is_home, a.team,
       CAST(count(p.gf) AS INT) AS matches_found,
       CAST(coalesce(sum(CASE WHEN p.gf > p.ga THEN 3 WHEN p.gf = p.ga THEN 1 ELSE 0 END), 0) AS INT) AS form_points,
       coalesce(avg(p.gf - p.ga), 0.0) AS goal_diff_avg,
       coalesce(sum(p.gf - p.ga), 0) / 5.0 AS goal_rate_diff,
       coalesce(avg(CASE WHEN p.gf > p.ga THEN 1.0 ELSE 0.0 END), 0.0) AS win_rate
FROM a LEFT JOIN p ON p.match_id = a.match_id AND p.is_home = a.is_home AND p.rn <= 5
GROUP BY a.match_id, a.is_home, a.team
