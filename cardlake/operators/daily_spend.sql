-- Authorized plus posted amount per card, transaction type and UTC day.
WITH t AS (
    SELECT * FROM card_transactions
    WHERE status IN ('AUTHORIZED', 'POSTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
)
SELECT card_id, transaction_type, CAST(authorized_at AT TIME ZONE 'UTC' AS DATE) AS spend_date,
       CAST(sum(amount) AS DECIMAL(25,2)) AS spend_amount, CAST(count(*) AS BIGINT) AS transaction_count
FROM t GROUP BY 1, 2, 3
