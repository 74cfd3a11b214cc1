-- Issuance parameters left out (null) filled with their declared defaults.
SELECT request_id, coalesce(card_format, 'PHYSICAL') AS card_format,
       CAST(coalesce(credit_limit, 0) AS DECIMAL(15,2)) AS credit_limit,
       CAST(coalesce(initial_balance, 0) AS DECIMAL(15,2)) AS initial_balance,
       coalesce(issued_by, 'SYSTEM') AS issued_by, template_id
FROM issue_requests
