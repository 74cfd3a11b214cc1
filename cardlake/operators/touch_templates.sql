-- Update time stamped on templates that received an accepted design assignment.
WITH req AS (SELECT * FROM card_requests WHERE kind = 'DESIGN'),
checked AS (
    SELECT r.*, CASE
        WHEN c.card_id IS NULL THEN 51000
        WHEN c.status IN ('CANCELLED', 'EXPIRED') THEN 51001
        WHEN t.template_id IS NULL OR NOT t.is_active THEN 51002
        WHEN NOT coalesce(CASE WHEN json_valid(t.compatible_product_classes)
                                    AND json_type(t.compatible_product_classes) = 'ARRAY'
                               THEN list_contains(CAST(t.compatible_product_classes AS VARCHAR[]), p.product_class)
                          END, false) THEN 51003 END AS code
    FROM req r
    LEFT JOIN cards c ON c.card_id = r.card_id
    LEFT JOIN card_types p ON p.card_type_id = c.card_type_id
    LEFT JOIN design_templates t ON t.template_id = r.template_id
), assigned AS (
    SELECT * FROM checked
    WHERE code IS NULL AND coalesce(length(custom_name_text) <= 26, true) AND coalesce(length(custom_color) <= 7, true)
      AND coalesce(length(monogram) <= 2, true)
)
SELECT t.template_id,
       CASE WHEN t.template_id IN (SELECT template_id FROM assigned) THEN TIMESTAMPTZ '2026-02-01 00:00:00+00'
            ELSE t.updated_at END AS updated_at
FROM design_templates t
