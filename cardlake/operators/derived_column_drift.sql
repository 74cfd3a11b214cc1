-- Stored derived columns that differ from their definition.
SELECT 'customers' AS table_name, customer_id AS record_id, 'full_name' AS column_name
FROM customers WHERE full_name IS DISTINCT FROM (first_name || ' ' || last_name)
UNION
SELECT 'cards', card_id, 'last_four_digits' FROM cards WHERE last_four_digits IS DISTINCT FROM right(masked_pan, 4)
UNION
SELECT 'cards', card_id, 'expires_at' FROM cards
WHERE expires_at IS DISTINCT FROM (CASE WHEN expiry_month BETWEEN 1 AND 12
                                        THEN make_timestamptz(expiry_year, expiry_month, 1, 0, 0, 0, 'UTC') END)
