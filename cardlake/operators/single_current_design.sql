-- Current designs retired so that each card keeps only its latest current design.
WITH cur AS (
    SELECT design_id, card_id,
           row_number() OVER (PARTITION BY card_id ORDER BY assigned_at DESC, design_id DESC) AS rn,
           count(*) OVER (PARTITION BY card_id) AS n
    FROM card_designs WHERE is_current
)
SELECT design_id, card_id, false AS is_current, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS replaced_at
FROM cur WHERE n > 1 AND rn > 1
