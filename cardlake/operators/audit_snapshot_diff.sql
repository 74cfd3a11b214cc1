-- Change log between the cards snapshot before and after the lifecycle run, one row per changed card.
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
           c.cancellation_reason AS reason, c.updated_at AS updated,
           CAST(NULL AS TIMESTAMPTZ) AS b_activated, CAST(NULL AS TIMESTAMPTZ) AS b_cancelled,
           CAST(NULL AS VARCHAR) AS b_reason, CAST(NULL AS TIMESTAMPTZ) AS b_updated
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
           CASE WHEN d.outcome = 'APPLIED' THEN e.requested_at ELSE s.updated END,
           s.activated, s.cancelled, s.reason, s.updated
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
),
last_move AS (
    SELECT DISTINCT ON (card_id) card_id, status, activated, cancelled, reason, updated
    FROM decided WHERE outcome = 'APPLIED' ORDER BY card_id, requested_at DESC, request_id DESC
),
merged AS (
    SELECT c.* REPLACE (coalesce(m.status, c.status) AS status,
                        CASE WHEN m.card_id IS NULL THEN c.activated_at ELSE m.activated END AS activated_at,
                        CASE WHEN m.card_id IS NULL THEN c.cancelled_at ELSE m.cancelled END AS cancelled_at,
                        CASE WHEN m.card_id IS NULL THEN c.cancellation_reason ELSE m.reason END AS cancellation_reason,
                        CASE WHEN m.card_id IS NULL THEN c.updated_at ELSE m.updated END AS updated_at)
    FROM cards c LEFT JOIN last_move m ON m.card_id = c.card_id
),
o AS (SELECT card_id AS k, '{' || concat_ws(',', CASE WHEN b.card_id IS NOT NULL THEN '"card_id":' || to_json(b.card_id) END,
        CASE WHEN b.customer_id IS NOT NULL THEN '"customer_id":' || to_json(b.customer_id) END,
        CASE WHEN b.card_type_id IS NOT NULL THEN '"card_type_id":' || CAST(b.card_type_id AS VARCHAR) END,
        CASE WHEN b.design_id IS NOT NULL THEN '"design_id":' || to_json(b.design_id) END,
        CASE WHEN b.masked_pan IS NOT NULL THEN '"masked_pan":' || to_json(b.masked_pan) END,
        CASE WHEN b.card_holder_name IS NOT NULL THEN '"card_holder_name":' || to_json(b.card_holder_name) END,
        CASE WHEN b.expiry_month IS NOT NULL THEN '"expiry_month":' || CAST(b.expiry_month AS VARCHAR) END,
        CASE WHEN b.expiry_year IS NOT NULL THEN '"expiry_year":' || CAST(b.expiry_year AS VARCHAR) END,
        CASE WHEN b.last_four_digits IS NOT NULL THEN '"last_four_digits":' || to_json(b.last_four_digits) END,
        CASE WHEN b.expires_at IS NOT NULL THEN '"expires_at":' || '"' || strftime(b.expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.card_format IS NOT NULL THEN '"card_format":' || to_json(b.card_format) END,
        CASE WHEN b.is_contactless IS NOT NULL THEN '"is_contactless":' || CASE WHEN b.is_contactless THEN 'true' ELSE 'false' END END,
        CASE WHEN b.is_online_enabled IS NOT NULL THEN '"is_online_enabled":' || CASE WHEN b.is_online_enabled THEN 'true' ELSE 'false' END END,
        CASE WHEN b.is_international IS NOT NULL THEN '"is_international":' || CASE WHEN b.is_international THEN 'true' ELSE 'false' END END,
        CASE WHEN b.status IS NOT NULL THEN '"status":' || to_json(b.status) END,
        CASE WHEN b.issued_at IS NOT NULL THEN '"issued_at":' || '"' || strftime(b.issued_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.activated_at IS NOT NULL THEN '"activated_at":' || '"' || strftime(b.activated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.last_used_at IS NOT NULL THEN '"last_used_at":' || '"' || strftime(b.last_used_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.cancelled_at IS NOT NULL THEN '"cancelled_at":' || '"' || strftime(b.cancelled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.cancellation_reason IS NOT NULL THEN '"cancellation_reason":' || to_json(b.cancellation_reason) END,
        CASE WHEN b.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(b.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.updated_at IS NOT NULL THEN '"updated_at":' || '"' || strftime(b.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS old_values FROM cards b),
n AS (SELECT card_id AS k, '{' || concat_ws(',', CASE WHEN a.card_id IS NOT NULL THEN '"card_id":' || to_json(a.card_id) END,
        CASE WHEN a.customer_id IS NOT NULL THEN '"customer_id":' || to_json(a.customer_id) END,
        CASE WHEN a.card_type_id IS NOT NULL THEN '"card_type_id":' || CAST(a.card_type_id AS VARCHAR) END,
        CASE WHEN a.design_id IS NOT NULL THEN '"design_id":' || to_json(a.design_id) END,
        CASE WHEN a.masked_pan IS NOT NULL THEN '"masked_pan":' || to_json(a.masked_pan) END,
        CASE WHEN a.card_holder_name IS NOT NULL THEN '"card_holder_name":' || to_json(a.card_holder_name) END,
        CASE WHEN a.expiry_month IS NOT NULL THEN '"expiry_month":' || CAST(a.expiry_month AS VARCHAR) END,
        CASE WHEN a.expiry_year IS NOT NULL THEN '"expiry_year":' || CAST(a.expiry_year AS VARCHAR) END,
        CASE WHEN a.last_four_digits IS NOT NULL THEN '"last_four_digits":' || to_json(a.last_four_digits) END,
        CASE WHEN a.expires_at IS NOT NULL THEN '"expires_at":' || '"' || strftime(a.expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.card_format IS NOT NULL THEN '"card_format":' || to_json(a.card_format) END,
        CASE WHEN a.is_contactless IS NOT NULL THEN '"is_contactless":' || CASE WHEN a.is_contactless THEN 'true' ELSE 'false' END END,
        CASE WHEN a.is_online_enabled IS NOT NULL THEN '"is_online_enabled":' || CASE WHEN a.is_online_enabled THEN 'true' ELSE 'false' END END,
        CASE WHEN a.is_international IS NOT NULL THEN '"is_international":' || CASE WHEN a.is_international THEN 'true' ELSE 'false' END END,
        CASE WHEN a.status IS NOT NULL THEN '"status":' || to_json(a.status) END,
        CASE WHEN a.issued_at IS NOT NULL THEN '"issued_at":' || '"' || strftime(a.issued_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.activated_at IS NOT NULL THEN '"activated_at":' || '"' || strftime(a.activated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.last_used_at IS NOT NULL THEN '"last_used_at":' || '"' || strftime(a.last_used_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.cancelled_at IS NOT NULL THEN '"cancelled_at":' || '"' || strftime(a.cancelled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.cancellation_reason IS NOT NULL THEN '"cancellation_reason":' || to_json(a.cancellation_reason) END,
        CASE WHEN a.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(a.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.updated_at IS NOT NULL THEN '"updated_at":' || '"' || strftime(a.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS new_values FROM merged a)
SELECT 'card' AS schema_name, 'cards' AS table_name,
       CASE WHEN o.k IS NOT NULL AND n.k IS NOT NULL THEN 'UPDATE' WHEN o.k IS NOT NULL THEN 'DELETE'
            ELSE 'INSERT' END AS operation,
       coalesce(o.k, n.k) AS record_id, o.old_values, n.new_values, 'SYSTEM' AS changed_by,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS changed_at
FROM o FULL OUTER JOIN n ON o.k = n.k
WHERE o.old_values IS DISTINCT FROM n.new_values
