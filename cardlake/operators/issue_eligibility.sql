-- The five ordered customer and product checks of each issuance request.
WITH checked AS (
    SELECT r.request_id,
           CASE WHEN c.customer_id IS NULL THEN 51000
                WHEN c.kyc_status IS DISTINCT FROM 'APPROVED' THEN 51001
                WHEN c.status IS DISTINCT FROM 'ACTIVE' THEN 51002
                WHEN p.card_type_id IS NULL THEN 51003
                WHEN NOT coalesce(p.is_active, false) THEN 51004 END AS error_code
    FROM issue_requests r
    LEFT JOIN customers c ON c.customer_id = r.customer_id
    LEFT JOIN card_types p ON p.card_type_id = r.card_type_id
)
SELECT request_id, error_code IS NULL AS eligible, CAST(error_code AS INTEGER) AS error_code FROM checked
