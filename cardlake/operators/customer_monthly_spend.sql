-- Monthly settled spend per customer across all of the customer's cards.
WITH settled AS (
    SELECT * FROM card_transactions
    WHERE status IN ('POSTED', 'REVERSED', 'DISPUTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
)
SELECT c.customer_id,
       date_trunc('month', s.authorized_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS statement_month,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(s.amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(count(DISTINCT s.card_id) AS BIGINT) AS cards_used,
       min(s.authorized_at) AS first_transaction_at,
       max(s.authorized_at) AS last_transaction_at
FROM settled s
JOIN cards c ON c.card_id = s.card_id
JOIN card_types p ON p.card_type_id = c.card_type_id
GROUP BY 1, 2
