WITH posted AS (
  SELECT DISTINCT transaction_id, account_id, amount, date_trunc('month', authorized_at AT TIME ZONE 'UTC') AS m
  FROM card_transactions
  WHERE status = 'POSTED' AND authorized_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND account_id IN (SELECT account_id FROM card_accounts)
), months AS (
  SELECT account_id, unnest(generate_series(min(m), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m FROM posted GROUP BY account_id
), sums AS (
  SELECT s.account_id, s.m, coalesce(sum(p.amount) FILTER (p.amount > 0), 0) AS charges, coalesce(sum(p.amount) FILTER (p.amount < 0), 0) AS credits,
         count(p.transaction_id) AS n
  FROM months s LEFT JOIN posted p ON p.account_id = s.account_id AND p.m = s.m GROUP BY ALL
), closed AS (
  SELECT *, sum(charges + credits) OVER (PARTITION BY account_id ORDER BY m) AS closing FROM sums
)
SELECT account_id, m AT TIME ZONE 'UTC' AS statement_month, closing - charges - credits AS opening_balance, charges, credits, closing AS closing_balance, n AS transaction_count
FROM closed
