-- Flattened legs with parsed price and prediction; empty tickets give leg_no 0.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM bet_tickets),
legs AS (SELECT ticket_id, account_id, placed_at, stake, unnest(legs) AS leg, unnest(generate_series(1, len(legs))) AS leg_no FROM t WHERE len(legs) > 0)
SELECT ticket_id, CAST(leg_no AS INT) AS leg_no, account_id, placed_at, stake, leg.match_id AS match_id, leg.home AS home,
       leg.away AS away, leg.odd AS odd_text,
       CASE WHEN regexp_full_match(trim(leg.odd), '[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(leg.odd) AS DECIMAL(8,2)) END AS odd,
       CASE WHEN regexp_full_match(trim(leg.prediction), '[0-9]+ *- *[0-9]+') THEN TRY_CAST(regexp_extract(trim(leg.prediction), '^([0-9]+)', 1) AS INT) END AS predicted_home,
       CASE WHEN regexp_full_match(trim(leg.prediction), '[0-9]+ *- *[0-9]+') THEN TRY_CAST(regexp_extract(trim(leg.prediction), '([0-9]+)$', 1) AS INT) END AS predicted_away
FROM legs
UNION ALL
SELECT ticket_id, 0, account_id, placed_at, stake, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM t WHERE len(legs) = 0
