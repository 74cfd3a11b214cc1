-- Text amounts of distinct authorization requests converted to money, with a flag for text that does not convert.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t, amount
    FROM auth_requests ORDER BY request_id, received_at
)
SELECT request_id,
       CASE WHEN regexp_full_match(t, '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(t AS DECIMAL(15,2)) END AS amount,
       amount IS NULL OR regexp_full_match(t, '-?[0-9]{1,13}(\.[0-9]{1,2})?') AS amount_valid
FROM r
