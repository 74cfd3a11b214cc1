-- Incoming rows failing an insert guard, as routed by the stream.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, card_id, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t,
           coalesce(transaction_type, 'PURCHASE') AS transaction_type, coalesce(status, 'AUTHORIZED') AS status
    FROM auth_requests ORDER BY request_id, received_at
), incoming AS (
    SELECT request_id, card_id, transaction_type, status, CAST(t AS DECIMAL(15,2)) AS amount
    FROM r WHERE regexp_full_match(t, '-?[0-9]{1,13}(\.[0-9]{1,2})?')
), tagged AS (
    SELECT i.request_id, i.card_id,
           CASE WHEN i.amount <= 0 AND i.transaction_type NOT IN ('REFUND', 'REVERSAL') THEN 51000
                WHEN i.status <> 'DECLINED' AND i.transaction_type IN ('PURCHASE', 'CASH_ADVANCE', 'CASH_WITHDRAWAL')
                     AND c.status <> 'ACTIVE' THEN 51001
                WHEN i.status <> 'DECLINED' AND i.transaction_type IN ('PURCHASE', 'CASH_ADVANCE', 'CASH_WITHDRAWAL')
                     AND EXISTS (SELECT 1 FROM card_limits l WHERE l.card_id = i.card_id
                                 AND i.amount > l.single_transaction_limit) THEN 51002 END AS error_code
    FROM incoming i LEFT JOIN cards c ON c.card_id = i.card_id
)
SELECT request_id, card_id, CAST(error_code AS INTEGER) AS error_code,
       CASE error_code WHEN 51000 THEN 'guard_positive_amount' WHEN 51001 THEN 'guard_active_card'
                       ELSE 'guard_single_limit' END AS guard
FROM tagged WHERE error_code IS NOT NULL
