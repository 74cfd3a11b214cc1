-- Monthly settled-spend groups kept by the stream, once caught up with its input.
WITH settled AS (
    SELECT * FROM card_transactions
    WHERE status IN ('POSTED', 'REVERSED', 'DISPUTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
), joined AS (
    SELECT s.*, c.customer_id, c.masked_pan, c.last_four_digits, p.product_class, p.network,
           date_trunc('month', s.authorized_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS statement_month
    FROM settled s
    JOIN cards c ON c.card_id = s.card_id
    JOIN card_types p ON p.card_type_id = c.card_type_id
)
SELECT card_id, statement_month, transaction_type, merchant_category_code, billing_currency,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM joined
GROUP BY card_id, customer_id, masked_pan, last_four_digits, product_class, network, statement_month,
         transaction_type, merchant_category_code, billing_currency
