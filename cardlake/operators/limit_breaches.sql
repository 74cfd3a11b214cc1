WITH spent AS (
  SELECT DISTINCT transaction_id, card_id, transaction_type AS kind, amount, is_international AS abroad, is_contactless AS tap, CAST(authorized_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM card_transactions WHERE status IN ('AUTHORIZED', 'POSTED') AND transaction_type IN ('PURCHASE', 'CASH_ADVANCE', 'CASH_WITHDRAWAL')
), used AS (
  SELECT 'daily_purchase_limit' AS name, card_id, d, sum(amount) AS used FROM spent WHERE kind = 'PURCHASE' GROUP BY ALL
  UNION ALL SELECT 'monthly_purchase_limit', card_id, CAST(date_trunc('month', d) AS DATE), sum(amount) FROM spent WHERE kind = 'PURCHASE' GROUP BY ALL
  UNION ALL SELECT 'daily_withdrawal_limit', card_id, d, sum(amount) FROM spent WHERE kind = 'CASH_WITHDRAWAL' GROUP BY ALL
  UNION ALL SELECT 'monthly_withdrawal_limit', card_id, CAST(date_trunc('month', d) AS DATE), sum(amount) FROM spent WHERE kind = 'CASH_WITHDRAWAL' GROUP BY ALL
  UNION ALL SELECT 'international_daily_limit', card_id, d, sum(amount) FROM spent WHERE abroad GROUP BY ALL
  UNION ALL SELECT 'contactless_limit', card_id, d, max(amount) FROM spent WHERE tap GROUP BY ALL
), stored AS (
  UNPIVOT (SELECT limit_id, card_id, daily_purchase_limit, monthly_purchase_limit, daily_withdrawal_limit, monthly_withdrawal_limit, international_daily_limit,
                  CAST(contactless_limit AS DECIMAL(12, 2)) AS contactless_limit FROM card_limits)
  ON COLUMNS(* EXCLUDE (limit_id, card_id)) INTO NAME name VALUE most
)
SELECT limit_id, s.name AS limit_name, d AS period_start, card_id, used AS used_amount, most AS limit_amount
FROM stored s JOIN used u USING (card_id) WHERE s.name = u.name AND used > most
