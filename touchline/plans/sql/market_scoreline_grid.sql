-- Poisson scoreline grid of priced fixtures, goal rates from the last five played matches.
WITH cards AS (
  SELECT page_id, fetched_at, unnest(m) AS card, unnest(generate_series(1, len(m))) AS card_no
  FROM (SELECT page_id, fetched_at, regexp_extract_all(html,
          '(?i)<div class="card match-row" data-id="[^"]*" data-home="[^"]*" data-away="[^"]*" data-odds="[^"]*"') AS m
        FROM (SELECT DISTINCT * FROM odds_pages))),
board AS (
  SELECT page_id, fetched_at, CAST(card_no AS INT) AS card_no,
         TRY_CAST(regexp_extract(card, '(?i)data-id="([^"]*)"', 1) AS BIGINT) AS match_id,
         trim(regexp_extract(card, '(?i)data-home="([^"]*)"', 1)) AS home,
         trim(regexp_extract(card, '(?i)data-away="([^"]*)"', 1)) AS away,
         list_transform(string_split(regexp_extract(card, '(?i)data-odds="([^"]*)"', 1), ','), lambda x: trim(x)) AS parts
  FROM cards),
priced AS (
  SELECT *, len(parts) = 3 AND list_bool_and(list_transform(parts,
              lambda x: regexp_full_match(x, '[0-9]+([.][0-9]+)?') AND TRY_CAST(x AS DOUBLE) > 0)) AS ok
  FROM board),
odds_board AS (
  SELECT page_id, fetched_at, card_no, match_id, home, away,
         CASE WHEN ok THEN CAST(parts[1] AS DOUBLE) END AS odds_home,
         CASE WHEN ok THEN CAST(parts[2] AS DOUBLE) END AS odds_draw,
         CASE WHEN ok THEN CAST(parts[3] AS DOUBLE) END AS odds_away
  FROM priced),
valid AS (SELECT * FROM odds_board WHERE match_id IS NOT NULL AND odds_home IS NOT NULL),
latest AS (SELECT match_id, fetched_at, page_id, odds_home, odds_draw, odds_away,
                  count(*) OVER (PARTITION BY match_id) AS n_quotes
           FROM valid QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, page_id DESC, card_no DESC) = 1),
implied AS (SELECT match_id, (1 / odds_home) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_home,
                   (1 / odds_draw) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_draw,
                   (1 / odds_away) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_away,
                   1 / odds_home + 1 / odds_draw + 1 / odds_away - 1 AS overround FROM latest),
picks AS (SELECT match_id, p_home, p_draw, p_away,
                 CASE WHEN p_draw >= p_home AND p_draw >= p_away THEN 'draw'
                      WHEN p_home >= p_away THEN 'home' ELSE 'away' END AS pick,
                 greatest(p_home, p_draw, p_away) AS confidence FROM implied),
m AS (SELECT DISTINCT * FROM match_results),
h AS (SELECT * FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
fx AS (SELECT * FROM m WHERE (home_score IS NULL OR away_score IS NULL) AND match_id IN (SELECT match_id FROM implied)),
a AS (SELECT match_id, match_date, home_team AS team, home_score - away_score AS d FROM h
      UNION ALL SELECT match_id, match_date, away_team, away_score - home_score FROM h),
sides AS (SELECT match_id, match_date, 'home' AS side, home_team AS team FROM fx
          UNION ALL SELECT match_id, match_date, 'away', away_team FROM fx),
ranked AS (SELECT s.match_id, s.side, e.d, row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY e.match_date DESC, e.match_id DESC) AS rn
           FROM sides s JOIN a e ON e.team = s.team AND e.match_date < s.match_date),
rates AS (SELECT match_id, side, sum(d) / 5.0 AS g FROM ranked WHERE rn <= 5 GROUP BY match_id, side),
grid AS (
  SELECT fx.match_id, hg.v AS home_goals, ag.v AS away_goals,
         greatest(0.1, (coalesce(gh.g, 0) + 1) * i.p_home + 0.5 * i.p_draw) AS lambda_home,
         greatest(0.1, (coalesce(ga.g, 0) + 1) * i.p_away + 0.5 * i.p_draw) AS lambda_away
  FROM fx JOIN implied i USING (match_id)
  LEFT JOIN rates gh ON gh.match_id = fx.match_id AND gh.side = 'home'
  LEFT JOIN rates ga ON ga.match_id = fx.match_id AND ga.side = 'away'
  CROSS JOIN (SELECT unnest(range(0, 6)) AS v) hg CROSS JOIN (SELECT unnest(range(0, 6)) AS v) ag),
cells AS (SELECT *, exp(-lambda_home) * pow(lambda_home, home_goals) / factorial(CAST(home_goals AS INTEGER))
                   * exp(-lambda_away) * pow(lambda_away, away_goals) / factorial(CAST(away_goals AS INTEGER)) AS prob FROM grid)
SELECT match_id, CAST(home_goals AS INT) AS home_goals, CAST(away_goals AS INT) AS away_goals, lambda_home, lambda_away,
       prob, round(prob * 100, 2) AS pct FROM cells
