-- Values outside the declared numeric ranges, bounds included.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers', CAST(customer_id AS VARCHAR), 'range:credit_score' FROM customers WHERE credit_score < 0 OR credit_score > 1000
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'range:minimum_credit_score' FROM card_types WHERE minimum_credit_score < 0 OR minimum_credit_score > 1000
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'range:expiry_month' FROM cards WHERE expiry_month < 1 OR expiry_month > 12
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'range:expiry_year' FROM cards WHERE expiry_year < 2020
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'range:credit_limit' FROM card_accounts WHERE credit_limit < 0
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'range:pending_amount' FROM card_accounts WHERE pending_amount < 0
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'range:installments' FROM card_transactions WHERE installments < 1 OR installments > 24
) AS v(table_name, record_id, rule)
