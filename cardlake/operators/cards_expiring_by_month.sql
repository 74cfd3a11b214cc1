-- Active cards leaving the active-cards report in each of the twelve months after 2026-01-01 UTC.
SELECT c.expires_at, p.product_class, CAST(count(*) AS BIGINT) AS card_count
FROM cards c
JOIN card_types p ON p.card_type_id = c.card_type_id
WHERE c.status = 'ACTIVE'
  AND c.expires_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND c.expires_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1, 2
