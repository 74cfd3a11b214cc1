-- Monthly settled spend per card, product, type, merchant category and billing currency.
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
SELECT card_id, customer_id, masked_pan, last_four_digits, product_class, network, statement_month,
       transaction_type, merchant_category_code, billing_currency,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(CAST(CAST(sum(amount) * 1000000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_amount,
       max(amount) AS max_single_transaction,
       min(authorized_at) AS first_transaction_at,
       max(authorized_at) AS last_transaction_at,
       CAST(count_if(is_online) AS BIGINT) AS online_count,
       CAST(count_if(is_international) AS BIGINT) AS international_count,
       CAST(count_if(is_contactless) AS BIGINT) AS contactless_count,
       CAST(count_if(status = 'REVERSED') AS BIGINT) AS reversal_count,
       CAST(count_if(status = 'DISPUTED') AS BIGINT) AS dispute_count
FROM joined
GROUP BY card_id, customer_id, masked_pan, last_four_digits, product_class, network, statement_month,
         transaction_type, merchant_category_code, billing_currency
