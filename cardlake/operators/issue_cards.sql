-- Bulk issuance verdicts: eligibility checks, then the declared rules of the rows to be written.
WITH r AS (
    SELECT request_id, requested_at, customer_id, card_type_id, card_holder_name, masked_pan, expiry_month,
           expiry_year, coalesce(card_format, 'PHYSICAL') AS card_format, template_id,
           CAST(coalesce(credit_limit, 0) AS DECIMAL(15,2)) AS credit_limit,
           CAST(coalesce(initial_balance, 0) AS DECIMAL(15,2)) AS initial_balance,
           coalesce(issued_by, 'SYSTEM') AS issued_by
    FROM issue_requests
),
checked AS (
    SELECT r.*, p.product_class,
           CASE WHEN c.customer_id IS NULL THEN 51000
                WHEN c.kyc_status IS DISTINCT FROM 'APPROVED' THEN 51001
                WHEN c.status IS DISTINCT FROM 'ACTIVE' THEN 51002
                WHEN p.card_type_id IS NULL THEN 51003
                WHEN NOT coalesce(p.is_active, false) THEN 51004 END AS eligibility_code,
           right(r.masked_pan, 4) AS last_four_digits,
           CASE WHEN r.expiry_month BETWEEN 1 AND 12
                THEN make_timestamptz(r.expiry_year, r.expiry_month, 1, 0, 0, 0, 'UTC') END AS expires_at,
           r.template_id IS NULL OR EXISTS (SELECT 1 FROM design_templates t WHERE t.template_id = r.template_id)
               AS template_found
    FROM r
    LEFT JOIN customers c ON c.customer_id = r.customer_id
    LEFT JOIN card_types p ON p.card_type_id = r.card_type_id
),
decided AS (
    SELECT *,
           CASE WHEN eligibility_code IS NOT NULL THEN 'issue_eligibility'
                WHEN masked_pan IS NULL THEN 'required:masked_pan'
                WHEN card_holder_name IS NULL THEN 'required:card_holder_name'
                WHEN expiry_month IS NULL THEN 'required:expiry_month'
                WHEN expiry_year IS NULL THEN 'required:expiry_year'
                WHEN card_format IS NULL THEN 'required:card_format'
                WHEN length(masked_pan) > 19 THEN 'width:masked_pan'
                WHEN length(card_holder_name) > 100 THEN 'width:card_holder_name'
                WHEN length(card_format) > 10 THEN 'width:card_format'
                WHEN card_format NOT IN ('PHYSICAL', 'VIRTUAL', 'BOTH') THEN 'enum:card_format'
                WHEN expiry_month < 1 OR expiry_month > 12 THEN 'range:expiry_month'
                WHEN expiry_year < 2020 THEN 'range:expiry_year'
                WHEN last_four_digits IS NULL THEN 'required:last_four_digits'
                WHEN expires_at IS NULL THEN 'required:expires_at'
                WHEN credit_limit < 0 THEN 'range:credit_limit'
                WHEN NOT template_found THEN 'fk:template_id'
                WHEN length(issued_by) > 100 THEN 'width:operator_id' END AS source
    FROM checked
)
SELECT request_id, CASE WHEN source IS NULL THEN 'ISSUED' ELSE 'REJECTED' END AS outcome,
       CAST(eligibility_code AS INTEGER) AS error_code, source,
       CASE WHEN source IS NULL THEN lower(substr(md5('issue_cards:cards:' || CAST(request_id AS VARCHAR)), 1, 8) || '-' || substr(md5('issue_cards:cards:' || CAST(request_id AS VARCHAR)), 9, 4) || '-' || substr(md5('issue_cards:cards:' || CAST(request_id AS VARCHAR)), 13, 4) || '-' || substr(md5('issue_cards:cards:' || CAST(request_id AS VARCHAR)), 17, 4) || '-' || substr(md5('issue_cards:cards:' || CAST(request_id AS VARCHAR)), 21, 12)) END AS card_id
FROM decided
