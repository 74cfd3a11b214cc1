-- Distinct (card status, requested status) pairs of status requests, classified.
WITH legal(from_status, to_status) AS (
    VALUES ('PENDING_ACTIVATION', 'ACTIVE'),
           ('ACTIVE', 'BLOCKED_TEMPORARY'), ('ACTIVE', 'BLOCKED_FRAUD'), ('ACTIVE', 'CANCELLED'),
           ('ACTIVE', 'LOST'), ('ACTIVE', 'STOLEN'), ('ACTIVE', 'EXPIRED'),
           ('BLOCKED_TEMPORARY', 'ACTIVE'), ('BLOCKED_TEMPORARY', 'BLOCKED_FRAUD'), ('BLOCKED_TEMPORARY', 'CANCELLED'),
           ('BLOCKED_FRAUD', 'CANCELLED'), ('LOST', 'CANCELLED'), ('STOLEN', 'CANCELLED')
), pairs AS (
    SELECT DISTINCT c.status AS from_status, r.new_status AS to_status
    FROM card_requests r JOIN cards c ON c.card_id = r.card_id
    WHERE r.kind = 'STATUS'
)
SELECT p.from_status, p.to_status,
       CASE WHEN p.from_status = p.to_status THEN 'NO_OP'
            WHEN l.from_status IS NOT NULL THEN 'LEGAL' ELSE 'ILLEGAL' END AS verdict
FROM pairs p
LEFT JOIN legal l ON l.from_status = p.from_status AND l.to_status = p.to_status
