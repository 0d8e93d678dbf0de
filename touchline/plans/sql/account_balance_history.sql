-- Per-account replay with a recursive CTE over entries in (entry_at, entry_id) order.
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
         FROM o JOIN run r ON r.account_id = o.account_id AND r.i = o.i)
SELECT entry_id, account_id, entry_at, kind, amount_value, applied, balance_after FROM hist
