-- Identity keys of applied status moves, consecutive in (requested_at, request_id) order.
WITH RECURSIVE
p AS (
    SELECT request_id, requested_at, card_id, kind, reason, operator_id, new_status,
           coalesce(initiated_by, CASE WHEN kind = 'BLOCK' THEN 'CUSTOMER' ELSE 'SYSTEM' END) AS ini,
           coalesce(channel, CASE WHEN kind = 'BLOCK' THEN 'APP' ELSE 'API' END) AS chan,
           coalesce(block_type, 'TEMPORARY') AS bt
    FROM card_requests WHERE kind IN ('STATUS', 'BLOCK')
),
q AS (
    SELECT *,
           CASE WHEN kind = 'BLOCK' AND bt NOT IN ('TEMPORARY', 'FRAUD') THEN 51000
                WHEN kind = 'BLOCK' AND ini = 'CUSTOMER' AND bt = 'FRAUD' THEN 51001 END AS pre_code,
           CASE WHEN kind = 'BLOCK' THEN CASE bt WHEN 'TEMPORARY' THEN 'BLOCKED_TEMPORARY'
                                                 WHEN 'FRAUD' THEN 'BLOCKED_FRAUD' END
                ELSE new_status END AS target,
           coalesce(length(reason) > 255 OR length(ini) > 20 OR length(operator_id) > 100 OR length(chan) > 20
                    OR ini NOT IN ('CUSTOMER', 'SYSTEM', 'RISK_ANALYST', 'FRAUD_ENGINE', 'SUPPORT')
                    OR chan NOT IN ('APP', 'WEB', 'IVR', 'BRANCH', 'API', 'BATCH'), false) AS rule_broken
    FROM p
),
ev AS (
    SELECT q.*, c.card_id IS NOT NULL AS known,
           row_number() OVER (PARTITION BY q.card_id ORDER BY q.requested_at, q.request_id) AS rn
    FROM q LEFT JOIN cards c ON c.card_id = q.card_id
),
steps AS (
    SELECT e.card_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS VARCHAR) AS outcome,
           CAST(NULL AS INTEGER) AS error_code, CAST(NULL AS VARCHAR) AS before_status,
           c.status AS status, c.activated_at AS activated, c.cancelled_at AS cancelled,
           c.cancellation_reason AS reason, c.updated_at AS updated
    FROM (SELECT DISTINCT card_id FROM ev) e LEFT JOIN cards c ON c.card_id = e.card_id
    UNION ALL
    SELECT e.card_id, e.rn, e.request_id, d.outcome, d.code, s.status,
           CASE WHEN d.outcome = 'APPLIED' THEN e.target ELSE s.status END,
           CASE WHEN d.outcome = 'APPLIED' AND e.target = 'ACTIVE' AND s.activated IS NULL THEN e.requested_at
                ELSE s.activated END,
           CASE WHEN d.outcome = 'APPLIED' AND e.target IN ('CANCELLED', 'LOST', 'STOLEN') THEN e.requested_at
                ELSE s.cancelled END,
           CASE WHEN d.outcome = 'APPLIED' AND e.target IN ('CANCELLED', 'LOST', 'STOLEN') THEN e.reason
                ELSE s.reason END,
           CASE WHEN d.outcome = 'APPLIED' THEN e.requested_at ELSE s.updated END
    FROM steps s
    JOIN ev e ON e.card_id = s.card_id AND e.rn = s.rn + 1,
    LATERAL (SELECT
        CASE WHEN e.pre_code IS NOT NULL THEN 'REJECTED'
             WHEN NOT e.known THEN 'REJECTED'
             WHEN e.target = s.status THEN 'NO_OP'
             WHEN NOT coalesce((s.status = 'PENDING_ACTIVATION' AND e.target = 'ACTIVE')
                  OR (s.status = 'ACTIVE' AND e.target IN ('BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'CANCELLED', 'LOST',
                                                          'STOLEN', 'EXPIRED'))
                  OR (s.status = 'BLOCKED_TEMPORARY' AND e.target IN ('ACTIVE', 'BLOCKED_FRAUD', 'CANCELLED'))
                  OR (s.status IN ('BLOCKED_FRAUD', 'LOST', 'STOLEN') AND e.target = 'CANCELLED'), false)
                  THEN 'REJECTED'
             WHEN e.rule_broken THEN 'REJECTED'
             ELSE 'APPLIED' END AS outcome,
        CASE WHEN e.pre_code IS NOT NULL THEN e.pre_code
             WHEN NOT e.known THEN 51000
             WHEN e.target = s.status THEN NULL
             WHEN NOT coalesce((s.status = 'PENDING_ACTIVATION' AND e.target = 'ACTIVE')
                  OR (s.status = 'ACTIVE' AND e.target IN ('BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'CANCELLED', 'LOST',
                                                          'STOLEN', 'EXPIRED'))
                  OR (s.status = 'BLOCKED_TEMPORARY' AND e.target IN ('ACTIVE', 'BLOCKED_FRAUD', 'CANCELLED'))
                  OR (s.status IN ('BLOCKED_FRAUD', 'LOST', 'STOLEN') AND e.target = 'CANCELLED'), false)
                  THEN 51001 END AS code) d
),
decided AS (
    SELECT s.*, e.requested_at, e.reason AS requested_reason, e.ini, e.operator_id, e.chan, e.known
    FROM steps s JOIN ev e ON e.request_id = s.request_id
    WHERE s.rn > 0
)
SELECT request_id, CAST(row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS history_id
FROM decided WHERE outcome = 'APPLIED'
