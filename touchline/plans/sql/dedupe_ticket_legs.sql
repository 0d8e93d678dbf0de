-- First leg per match on each ticket.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM bet_tickets),
legs AS (SELECT ticket_id, unnest(legs) AS leg, unnest(generate_series(1, len(legs))) AS leg_no FROM t),
kept AS (SELECT ticket_id, CAST(leg_no AS INT) AS leg_no, leg.match_id AS match_id, leg.home AS home, leg.away AS away,
                leg.odd AS odd_text, leg.prediction AS prediction
         FROM legs QUALIFY row_number() OVER (PARTITION BY ticket_id, leg.match_id ORDER BY leg_no) = 1)
SELECT * FROM kept
