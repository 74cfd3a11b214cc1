-- One audit row per applied status move, with the card images before and after it.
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
)
SELECT 'card' AS schema_name, 'cards' AS table_name, 'UPDATE' AS operation, m.card_id AS record_id,
       '{' || concat_ws(',', CASE WHEN c.card_id IS NOT NULL THEN '"card_id":' || to_json(c.card_id) END,
        CASE WHEN c.customer_id IS NOT NULL THEN '"customer_id":' || to_json(c.customer_id) END,
        CASE WHEN c.card_type_id IS NOT NULL THEN '"card_type_id":' || CAST(c.card_type_id AS VARCHAR) END,
        CASE WHEN c.design_id IS NOT NULL THEN '"design_id":' || to_json(c.design_id) END,
        CASE WHEN c.masked_pan IS NOT NULL THEN '"masked_pan":' || to_json(c.masked_pan) END,
        CASE WHEN c.card_holder_name IS NOT NULL THEN '"card_holder_name":' || to_json(c.card_holder_name) END,
        CASE WHEN c.expiry_month IS NOT NULL THEN '"expiry_month":' || CAST(c.expiry_month AS VARCHAR) END,
        CASE WHEN c.expiry_year IS NOT NULL THEN '"expiry_year":' || CAST(c.expiry_year AS VARCHAR) END,
        CASE WHEN c.last_four_digits IS NOT NULL THEN '"last_four_digits":' || to_json(c.last_four_digits) END,
        CASE WHEN c.expires_at IS NOT NULL THEN '"expires_at":' || '"' || strftime(c.expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN c.card_format IS NOT NULL THEN '"card_format":' || to_json(c.card_format) END,
        CASE WHEN c.is_contactless IS NOT NULL THEN '"is_contactless":' || CASE WHEN c.is_contactless THEN 'true' ELSE 'false' END END,
        CASE WHEN c.is_online_enabled IS NOT NULL THEN '"is_online_enabled":' || CASE WHEN c.is_online_enabled THEN 'true' ELSE 'false' END END,
        CASE WHEN c.is_international IS NOT NULL THEN '"is_international":' || CASE WHEN c.is_international THEN 'true' ELSE 'false' END END,
        CASE WHEN m.before_status IS NOT NULL THEN '"status":' || to_json(m.before_status) END,
        CASE WHEN c.issued_at IS NOT NULL THEN '"issued_at":' || '"' || strftime(c.issued_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.b_activated IS NOT NULL THEN '"activated_at":' || '"' || strftime(m.b_activated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN c.last_used_at IS NOT NULL THEN '"last_used_at":' || '"' || strftime(c.last_used_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.b_cancelled IS NOT NULL THEN '"cancelled_at":' || '"' || strftime(m.b_cancelled AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.b_reason IS NOT NULL THEN '"cancellation_reason":' || to_json(m.b_reason) END,
        CASE WHEN c.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(c.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.b_updated IS NOT NULL THEN '"updated_at":' || '"' || strftime(m.b_updated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS old_values,
       '{' || concat_ws(',', CASE WHEN c.card_id IS NOT NULL THEN '"card_id":' || to_json(c.card_id) END,
        CASE WHEN c.customer_id IS NOT NULL THEN '"customer_id":' || to_json(c.customer_id) END,
        CASE WHEN c.card_type_id IS NOT NULL THEN '"card_type_id":' || CAST(c.card_type_id AS VARCHAR) END,
        CASE WHEN c.design_id IS NOT NULL THEN '"design_id":' || to_json(c.design_id) END,
        CASE WHEN c.masked_pan IS NOT NULL THEN '"masked_pan":' || to_json(c.masked_pan) END,
        CASE WHEN c.card_holder_name IS NOT NULL THEN '"card_holder_name":' || to_json(c.card_holder_name) END,
        CASE WHEN c.expiry_month IS NOT NULL THEN '"expiry_month":' || CAST(c.expiry_month AS VARCHAR) END,
        CASE WHEN c.expiry_year IS NOT NULL THEN '"expiry_year":' || CAST(c.expiry_year AS VARCHAR) END,
        CASE WHEN c.last_four_digits IS NOT NULL THEN '"last_four_digits":' || to_json(c.last_four_digits) END,
        CASE WHEN c.expires_at IS NOT NULL THEN '"expires_at":' || '"' || strftime(c.expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN c.card_format IS NOT NULL THEN '"card_format":' || to_json(c.card_format) END,
        CASE WHEN c.is_contactless IS NOT NULL THEN '"is_contactless":' || CASE WHEN c.is_contactless THEN 'true' ELSE 'false' END END,
        CASE WHEN c.is_online_enabled IS NOT NULL THEN '"is_online_enabled":' || CASE WHEN c.is_online_enabled THEN 'true' ELSE 'false' END END,
        CASE WHEN c.is_international IS NOT NULL THEN '"is_international":' || CASE WHEN c.is_international THEN 'true' ELSE 'false' END END,
        CASE WHEN m.status IS NOT NULL THEN '"status":' || to_json(m.status) END,
        CASE WHEN c.issued_at IS NOT NULL THEN '"issued_at":' || '"' || strftime(c.issued_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.activated IS NOT NULL THEN '"activated_at":' || '"' || strftime(m.activated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN c.last_used_at IS NOT NULL THEN '"last_used_at":' || '"' || strftime(c.last_used_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.cancelled IS NOT NULL THEN '"cancelled_at":' || '"' || strftime(m.cancelled AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.reason IS NOT NULL THEN '"cancellation_reason":' || to_json(m.reason) END,
        CASE WHEN c.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(c.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN m.updated IS NOT NULL THEN '"updated_at":' || '"' || strftime(m.updated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS new_values,
       m.ini AS changed_by, m.requested_at AS changed_at
FROM decided m JOIN cards c ON c.card_id = m.card_id
WHERE m.outcome = 'APPLIED'
