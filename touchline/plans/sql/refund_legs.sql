-- Refund-graded legs of accepted tickets return stake / kept legs.
WITH RECURSIVE e AS (
  SELECT DISTINCT entry_id, account_id, entry_at, ticket_id,
         CASE lower(trim(entry_type)) WHEN 'crédit' THEN 'credit' WHEN 'pari' THEN 'stake' WHEN 'gain' THEN 'payout'
              WHEN 'remboursement' THEN 'refund' WHEN 'réinitialisation' THEN 'reset' END AS kind,
         CASE WHEN regexp_full_match(trim(amount), '[0-9]+([.][0-9]{1,2})?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END AS amount_value
  FROM ledger_entries),
o AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY entry_at, entry_id) AS i FROM e),
run(account_id, i, bal, applied) AS (
  SELECT DISTINCT account_id, 0::BIGINT, 1000.00::DECIMAL(18,2), true FROM o
  UNION ALL
  SELECT o.account_id, o.i,
         CASE WHEN o.kind = 'reset' THEN coalesce(o.amount_value, 1000.00)
              WHEN o.kind IS NULL OR o.amount_value IS NULL THEN r.bal
              WHEN o.kind = 'stake' THEN CASE WHEN o.amount_value <= r.bal THEN r.bal - o.amount_value ELSE r.bal END
              ELSE r.bal + o.amount_value END::DECIMAL(18,2),
         CASE WHEN o.kind = 'reset' THEN true
              WHEN o.kind IS NULL OR o.amount_value IS NULL THEN false
              WHEN o.kind = 'stake' THEN o.amount_value <= r.bal ELSE true END
  FROM run r JOIN o ON o.account_id = r.account_id AND o.i = r.i + 1),
hist AS (SELECT o.entry_id, o.account_id, o.entry_at, o.kind, o.amount_value, r.applied, r.bal AS balance_after, o.i
         FROM o JOIN run r ON r.account_id = o.account_id AND r.i = o.i),
t AS (SELECT DISTINCT ON (ticket_id) * FROM bet_tickets),
legs AS (SELECT ticket_id, unnest(legs) AS leg, unnest(generate_series(1, len(legs))) AS leg_no FROM t),
kept AS (SELECT ticket_id, CAST(leg_no AS INT) AS leg_no, leg.match_id AS match_id, leg.home AS home, leg.away AS away,
                leg.odd AS odd_text, leg.prediction AS prediction
         FROM legs QUALIFY row_number() OVER (PARTITION BY ticket_id, leg.match_id ORDER BY leg_no) = 1),
bal AS (SELECT account_id, entry_at, entry_id, balance_after FROM hist),
vt AS (SELECT t.ticket_id, t.account_id, t.stake, len(t.legs) AS n,
              coalesce((SELECT bool_and(regexp_full_match(trim(k.prediction), '[0-9]+ *- *[0-9]+')) FROM kept k WHERE k.ticket_id = t.ticket_id), true) AS preds_ok,
              coalesce((SELECT arg_max(b.balance_after, (b.entry_at, b.entry_id)) FROM bal b WHERE b.account_id = t.account_id AND b.entry_at < t.placed_at), 1000.00)::DECIMAL(18,2) AS balance_before
       FROM t),
verdict AS (SELECT ticket_id, account_id, balance_before,
                   CASE WHEN n = 0 THEN 'no_legs' WHEN stake IS NULL OR stake <= 0 THEN 'bad_stake'
                        WHEN stake > balance_before THEN 'no_funds' WHEN NOT preds_ok THEN 'bad_prediction' END AS reject_reason
            FROM vt),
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
SELECT g.ticket_id, g.leg_no, v.account_id, t.stake / (SELECT count(*) FROM kept k WHERE k.ticket_id = g.ticket_id) AS refund
FROM graded2 g JOIN verdict v USING (ticket_id) JOIN t USING (ticket_id)
WHERE g.status = 'refund' AND v.reject_reason IS NULL
