-- Potential return of each ticket.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM bet_tickets),
legs AS (SELECT ticket_id, unnest(legs) AS leg, unnest(generate_series(1, len(legs))) AS leg_no FROM t),
kept AS (SELECT ticket_id, CAST(leg_no AS INT) AS leg_no, leg.match_id AS match_id, leg.home AS home, leg.away AS away,
                leg.odd AS odd_text, leg.prediction AS prediction
         FROM legs QUALIFY row_number() OVER (PARTITION BY ticket_id, leg.match_id ORDER BY leg_no) = 1),
px AS (
  SELECT t.ticket_id, CAST(count(k.leg_no) AS INT) AS n_legs,
         coalesce(product(CASE WHEN regexp_full_match(trim(k.odd_text), '[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(k.odd_text) AS DOUBLE) ELSE 1.0 END ORDER BY k.leg_no), 1.0) AS odds_product,
         CAST(coalesce(any_value(t.stake), 0) AS DECIMAL(18,6)) AS stake_used,
         list_reduce(list(CASE WHEN regexp_full_match(trim(k.odd_text), '[0-9]+([.][0-9]+)?') THEN CAST(replace(trim(k.odd_text), '.', '') AS HUGEINT) ELSE 1 END), lambda a, b: a * b) AS digits,
         CAST(6 + coalesce(sum(CASE WHEN regexp_full_match(trim(k.odd_text), '[0-9]+[.][0-9]+') THEN length(regexp_extract(trim(k.odd_text), '[.]([0-9]+)$', 1)) END), 0) AS INT) AS places
  FROM t LEFT JOIN kept k USING (ticket_id) GROUP BY t.ticket_id),
priced AS (SELECT ticket_id, n_legs, odds_product, stake_used,
                  CAST(sign(stake_used) * CAST((CAST(abs(stake_used) * 1000000 AS HUGEINT) * digits + CAST('5' || repeat('0', places - 3) AS HUGEINT)) // CAST('1' || repeat('0', places - 2) AS HUGEINT) AS DECIMAL(24,0))
                       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS potential FROM px)
SELECT * FROM priced
