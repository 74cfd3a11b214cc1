-- Account and limit rows whose columns contradict each other.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'available_within_limit' FROM card_accounts WHERE available_balance > credit_limit
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'daily_within_monthly_purchase' FROM card_limits WHERE daily_purchase_limit > monthly_purchase_limit
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'daily_within_monthly_withdrawal' FROM card_limits WHERE daily_withdrawal_limit > monthly_withdrawal_limit
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'single_within_daily_purchase' FROM card_limits WHERE single_transaction_limit > daily_purchase_limit
) AS v(table_name, record_id, rule)
