-- Cards with more than one current design.
SELECT card_id, CAST(count(*) AS BIGINT) AS current_designs, max(assigned_at) AS latest_assigned_at
FROM card_designs
WHERE is_current
GROUP BY card_id
HAVING count(*) > 1
