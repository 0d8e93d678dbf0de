-- Fixture features from ranked history strictly before each fixture's date (brute force).
WITH m AS (SELECT DISTINCT * FROM match_results),
h AS (SELECT * FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
fx AS (SELECT * FROM m WHERE home_score IS NULL OR away_score IS NULL),
rk AS (SELECT team_name, rank_date, rank FROM rank_snapshots
       QUALIFY row_number() OVER (PARTITION BY team_name, rank_date ORDER BY snapshot_id DESC) = 1),
r AS (SELECT h.*, hr.rank AS hrank, ar.rank AS arank FROM h
      ASOF LEFT JOIN rk hr ON hr.team_name = h.home_team AND h.match_date > hr.rank_date
      ASOF LEFT JOIN rk ar ON ar.team_name = h.away_team AND h.match_date > ar.rank_date),
hist AS (SELECT * FROM r WHERE hrank IS NOT NULL AND arank IS NOT NULL),
f AS (SELECT fx.*, hr.rank AS home_team_rank, ar.rank AS away_team_rank FROM fx
      ASOF LEFT JOIN rk hr ON hr.team_name = fx.home_team AND fx.match_date > hr.rank_date
      ASOF LEFT JOIN rk ar ON ar.team_name = fx.away_team AND fx.match_date > ar.rank_date),
a AS (SELECT match_id, match_date, home_team AS team, home_score AS gf, away_score AS ga FROM hist
      UNION ALL SELECT match_id, match_date, away_team, away_score, home_score FROM hist),
side AS (SELECT t.match_id, t.is_home, e.gf, e.ga,
                row_number() OVER (PARTITION BY t.match_id, t.is_home ORDER BY e.match_date DESC, e.match_id DESC) AS rn
         FROM (SELECT match_id, match_date, true AS is_home, home_team AS team FROM f
               UNION ALL SELECT match_id, match_date, false, away_team FROM f) t
         JOIN a e ON e.team = t.team AND e.match_date < t.match_date),
form AS (SELECT match_id, is_home, CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS INT) AS pts,
                avg(gf - ga) AS gd FROM side WHERE rn <= 5 GROUP BY match_id, is_home),
meet AS (SELECT t.match_id, t.home_team AS cur_home, e.home_team, e.home_score, e.away_score,
                row_number() OVER (PARTITION BY t.match_id ORDER BY e.match_date DESC, e.match_id DESC) AS rn
         FROM f t JOIN hist e ON e.match_date < t.match_date
          AND ((e.home_team = t.home_team AND e.away_team = t.away_team)
            OR (e.home_team = t.away_team AND e.away_team = t.home_team))),
h2h AS (SELECT match_id, CAST(sum(CASE WHEN home_score = away_score THEN 0
                                       WHEN (home_score > away_score) = (home_team = cur_home) THEN 3 ELSE -3 END) AS INT) AS pd
        FROM meet WHERE rn <= 5 GROUP BY match_id)
SELECT f.match_id, f.match_date, f.home_team, f.away_team, f.home_team_rank, f.away_team_rank,
       coalesce(fh.pts, 0) AS home_team_form, coalesce(fa.pts, 0) AS away_team_form,
       coalesce(fh.gd, 0.0) AS home_goal_diff, coalesce(fa.gd, 0.0) AS away_goal_diff,
       CAST(CASE WHEN contains(f.tournament, 'FIFA World Cup') THEN 4
                 WHEN contains(f.tournament, 'UEFA Euro') OR contains(f.tournament, 'Copa América') THEN 3
                 WHEN contains(f.tournament, 'qualification') THEN 2 ELSE 1 END AS INT) AS tournament_importance,
       CAST(CASE WHEN f.neutral THEN 1 ELSE 0 END AS INT) AS is_neutral,
       coalesce(x.pd, 0) AS h2h_points_diff
FROM f
LEFT JOIN form fh ON fh.match_id = f.match_id AND fh.is_home
LEFT JOIN form fa ON fa.match_id = f.match_id AND NOT fa.is_home
LEFT JOIN h2h x ON x.match_id = f.match_id
