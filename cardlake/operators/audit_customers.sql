-- Audit rows for the customer review: closed customers removed, pending KYC moved to review.
WITH before AS (SELECT * FROM customers),
after AS (
    SELECT * REPLACE (CASE WHEN kyc_status = 'PENDING' THEN 'IN_REVIEW' ELSE kyc_status END AS kyc_status,
                      CASE WHEN kyc_status = 'PENDING' THEN TIMESTAMPTZ '2026-01-15 00:00:00+00'
                           ELSE updated_at END AS updated_at)
    FROM customers WHERE status IS DISTINCT FROM 'CLOSED'
),
o AS (SELECT customer_id AS k, '{' || concat_ws(',', CASE WHEN b.customer_id IS NOT NULL THEN '"customer_id":' || to_json(b.customer_id) END,
        CASE WHEN b.first_name IS NOT NULL THEN '"first_name":' || to_json(b.first_name) END,
        CASE WHEN b.last_name IS NOT NULL THEN '"last_name":' || to_json(b.last_name) END,
        CASE WHEN b.full_name IS NOT NULL THEN '"full_name":' || to_json(b.full_name) END,
        CASE WHEN b.email IS NOT NULL THEN '"email":' || to_json(b.email) END,
        CASE WHEN b.phone IS NOT NULL THEN '"phone":' || to_json(b.phone) END,
        CASE WHEN b.date_of_birth IS NOT NULL THEN '"date_of_birth":' || '"' || strftime(b.date_of_birth, '%Y-%m-%d') || '"' END,
        CASE WHEN b.taxpayer_id IS NOT NULL THEN '"taxpayer_id":' || to_json(b.taxpayer_id) END,
        CASE WHEN b.nationality IS NOT NULL THEN '"nationality":' || to_json(b.nationality) END,
        CASE WHEN b.gender IS NOT NULL THEN '"gender":' || to_json(b.gender) END,
        CASE WHEN b.income_range IS NOT NULL THEN '"income_range":' || to_json(b.income_range) END,
        CASE WHEN b.credit_score IS NOT NULL THEN '"credit_score":' || CAST(b.credit_score AS VARCHAR) END,
        CASE WHEN b.kyc_status IS NOT NULL THEN '"kyc_status":' || to_json(b.kyc_status) END,
        CASE WHEN b.status IS NOT NULL THEN '"status":' || to_json(b.status) END,
        CASE WHEN b.onboarded_at IS NOT NULL THEN '"onboarded_at":' || '"' || strftime(b.onboarded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.last_login_at IS NOT NULL THEN '"last_login_at":' || '"' || strftime(b.last_login_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(b.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN b.updated_at IS NOT NULL THEN '"updated_at":' || '"' || strftime(b.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS old_values FROM before b),
n AS (SELECT customer_id AS k, '{' || concat_ws(',', CASE WHEN a.customer_id IS NOT NULL THEN '"customer_id":' || to_json(a.customer_id) END,
        CASE WHEN a.first_name IS NOT NULL THEN '"first_name":' || to_json(a.first_name) END,
        CASE WHEN a.last_name IS NOT NULL THEN '"last_name":' || to_json(a.last_name) END,
        CASE WHEN a.full_name IS NOT NULL THEN '"full_name":' || to_json(a.full_name) END,
        CASE WHEN a.email IS NOT NULL THEN '"email":' || to_json(a.email) END,
        CASE WHEN a.phone IS NOT NULL THEN '"phone":' || to_json(a.phone) END,
        CASE WHEN a.date_of_birth IS NOT NULL THEN '"date_of_birth":' || '"' || strftime(a.date_of_birth, '%Y-%m-%d') || '"' END,
        CASE WHEN a.taxpayer_id IS NOT NULL THEN '"taxpayer_id":' || to_json(a.taxpayer_id) END,
        CASE WHEN a.nationality IS NOT NULL THEN '"nationality":' || to_json(a.nationality) END,
        CASE WHEN a.gender IS NOT NULL THEN '"gender":' || to_json(a.gender) END,
        CASE WHEN a.income_range IS NOT NULL THEN '"income_range":' || to_json(a.income_range) END,
        CASE WHEN a.credit_score IS NOT NULL THEN '"credit_score":' || CAST(a.credit_score AS VARCHAR) END,
        CASE WHEN a.kyc_status IS NOT NULL THEN '"kyc_status":' || to_json(a.kyc_status) END,
        CASE WHEN a.status IS NOT NULL THEN '"status":' || to_json(a.status) END,
        CASE WHEN a.onboarded_at IS NOT NULL THEN '"onboarded_at":' || '"' || strftime(a.onboarded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.last_login_at IS NOT NULL THEN '"last_login_at":' || '"' || strftime(a.last_login_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(a.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN a.updated_at IS NOT NULL THEN '"updated_at":' || '"' || strftime(a.updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS new_values FROM after a)
SELECT 'customer' AS schema_name, 'customers' AS table_name,
       CASE WHEN o.k IS NOT NULL AND n.k IS NOT NULL THEN 'UPDATE' WHEN o.k IS NOT NULL THEN 'DELETE'
            ELSE 'INSERT' END AS operation,
       coalesce(o.k, n.k) AS record_id, o.old_values, n.new_values, 'SYSTEM' AS changed_by,
       TIMESTAMPTZ '2026-01-15 00:00:00+00' AS changed_at
FROM o FULL OUTER JOIN n ON o.k = n.k
WHERE o.old_values IS DISTINCT FROM n.new_values
