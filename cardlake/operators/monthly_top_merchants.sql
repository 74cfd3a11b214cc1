-- The ten merchants with the largest settled amount in each month, ties by merchant_id.
WITH t AS (
    SELECT * FROM card_transactions
    WHERE status IN ('POSTED', 'REVERSED', 'DISPUTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
), m AS (
    SELECT date_trunc('month', authorized_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS statement_month,
           merchant_id, sum(amount) AS total_amount, count(*) AS transaction_count
    FROM t WHERE merchant_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY statement_month ORDER BY total_amount DESC, merchant_id) AS merchant_rank
    FROM m
)
SELECT statement_month, CAST(merchant_rank AS INTEGER) AS merchant_rank, merchant_id,
       CAST(total_amount AS DECIMAL(25,2)) AS total_amount, CAST(transaction_count AS BIGINT) AS transaction_count
FROM r WHERE merchant_rank <= 10
