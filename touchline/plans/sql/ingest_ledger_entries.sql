-- Normalised ledger entries.
WITH e AS (
  SELECT DISTINCT entry_id, account_id, entry_at, ticket_id,
         CASE lower(trim(entry_type)) WHEN 'crédit' THEN 'credit' WHEN 'pari' THEN 'stake' WHEN 'gain' THEN 'payout'
              WHEN 'remboursement' THEN 'refund' WHEN 'réinitialisation' THEN 'reset' END AS kind,
         CASE WHEN regexp_full_match(trim(amount), '[0-9]+([.][0-9]{1,2})?') THEN CAST(trim(amount) AS DECIMAL(18,2)) END AS amount_value
  FROM ledger_entries)
SELECT entry_id, account_id, entry_at, ticket_id, kind, amount_value, kind IS NOT NULL AND amount_value IS NOT NULL AS valid FROM e
