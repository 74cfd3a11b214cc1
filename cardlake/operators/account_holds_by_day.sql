WITH holds AS (
  SELECT DISTINCT transaction_id, account_id, amount, authorized_at AS b, least(posted_at, reversed_at) AS e
  FROM card_transactions WHERE status IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DISPUTED')
), moves AS (
  SELECT account_id, CAST(b AT TIME ZONE 'UTC' AS DATE) AS d, amount AS placed, 0 AS released FROM holds WHERE e IS NULL OR e > b
  UNION ALL
  SELECT account_id, CAST(e AT TIME ZONE 'UTC' AS DATE), 0, amount FROM holds WHERE e > b
), days AS (
  SELECT account_id, d, sum(placed) AS placed, sum(released) AS released FROM moves GROUP BY ALL
)
SELECT account_id, d AS hold_date, placed, released, sum(placed - released) OVER (PARTITION BY account_id ORDER BY d) AS held FROM days
