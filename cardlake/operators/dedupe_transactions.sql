-- Per transaction id: how many rows carry it and whether they are all equal.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT CAST(t AS VARCHAR)) = 1 AS identical
FROM card_transactions t GROUP BY transaction_id
