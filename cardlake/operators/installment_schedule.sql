WITH bought AS (
  SELECT DISTINCT transaction_id, account_id, billing_currency, installments AS n, authorized_at, CAST(amount * 100 AS BIGINT) AS cents
  FROM card_transactions WHERE transaction_type = 'PURCHASE' AND status = 'POSTED' AND amount > 0 AND installments BETWEEN 2 AND 24
), parts AS (
  SELECT *, unnest(range(1, n + 1)) AS k FROM bought
)
SELECT transaction_id, k AS installment_number, account_id, billing_currency,
       (date_trunc('month', authorized_at AT TIME ZONE 'UTC') + to_months(CAST(k - 1 AS INT))) AT TIME ZONE 'UTC' AS due_month,
       CAST((cents // n + CASE WHEN k = 1 THEN cents % n ELSE 0 END) / 100 AS DECIMAL(15, 2)) AS amount
FROM parts
