-- Block requests validated and mapped to their target status.
WITH b AS (
    SELECT request_id, card_id, coalesce(block_type, 'TEMPORARY') AS bt, coalesce(initiated_by, 'CUSTOMER') AS ini
    FROM card_requests WHERE kind = 'BLOCK'
), c AS (
    SELECT *, CASE WHEN bt NOT IN ('TEMPORARY', 'FRAUD') THEN 51000
                   WHEN ini = 'CUSTOMER' AND bt = 'FRAUD' THEN 51001 END AS code
    FROM b
)
SELECT request_id, card_id, CASE WHEN code IS NULL THEN 'MAPPED' ELSE 'REJECTED' END AS outcome,
       CAST(code AS INTEGER) AS error_code,
       CASE WHEN code IS NULL THEN CASE WHEN bt = 'TEMPORARY' THEN 'BLOCKED_TEMPORARY' ELSE 'BLOCKED_FRAUD' END END
           AS target_status
FROM c
