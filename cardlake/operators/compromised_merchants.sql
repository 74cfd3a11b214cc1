WITH t AS (
  SELECT DISTINCT transaction_id, card_id, merchant_id, status, authorized_at AS paid_at
  FROM card_transactions WHERE status IN ('POSTED', 'REVERSED', 'DISPUTED') AND merchant_id IS NOT NULL
), exposed AS (
  SELECT *, EXISTS (SELECT 1 FROM t d WHERE d.card_id = t.card_id AND d.status = 'DISPUTED' AND d.merchant_id <> t.merchant_id AND d.paid_at > t.paid_at) AS hit FROM t
)
SELECT merchant_id, count(DISTINCT card_id) AS cards_seen, count(DISTINCT card_id) FILTER (hit) AS cards_exposed,
       count(DISTINCT card_id) FILTER (hit) / count(DISTINCT card_id) AS exposed_share, min(paid_at) FILTER (hit) AS first_exposed_at, max(paid_at) FILTER (hit) AS last_exposed_at
FROM exposed GROUP BY merchant_id HAVING count(*) FILTER (hit) > 0
