-- Kept legs graded against final scores.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM bet_tickets),
legs AS (SELECT ticket_id, unnest(legs) AS leg, unnest(generate_series(1, len(legs))) AS leg_no FROM t),
kept AS (SELECT ticket_id, CAST(leg_no AS INT) AS leg_no, leg.match_id AS match_id, leg.home AS home, leg.away AS away,
                leg.odd AS odd_text, leg.prediction AS prediction
         FROM legs QUALIFY row_number() OVER (PARTITION BY ticket_id, leg.match_id ORDER BY leg_no) = 1),
fs AS (SELECT * FROM score_reports WHERE home_score >= 0 AND away_score >= 0
               QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported_at DESC, report_id DESC) = 1),
graded AS (
  SELECT k.ticket_id, k.leg_no, k.match_id,
         CASE WHEN regexp_full_match(trim(k.prediction), '[0-9]+ *- *[0-9]+') THEN TRY_CAST(regexp_extract(trim(k.prediction), '^([0-9]+)', 1) AS INT) END AS predicted_home,
         CASE WHEN regexp_full_match(trim(k.prediction), '[0-9]+ *- *[0-9]+') THEN TRY_CAST(regexp_extract(trim(k.prediction), '([0-9]+)$', 1) AS INT) END AS predicted_away,
         fs.home_score AS real_home, fs.away_score AS real_away, fs.reported_at
  FROM kept k LEFT JOIN fs USING (match_id)),
graded2 AS (SELECT *, CASE WHEN predicted_home IS NULL THEN 'invalid' WHEN real_home IS NULL THEN 'pending'
                           WHEN predicted_home = real_home AND predicted_away = real_away THEN 'win'
                           WHEN sign(predicted_home - predicted_away) = sign(real_home - real_away) THEN 'refund'
                           ELSE 'loss' END AS status FROM graded)
SELECT ticket_id, leg_no, match_id, predicted_home, predicted_away, real_home, real_away, status FROM graded2
