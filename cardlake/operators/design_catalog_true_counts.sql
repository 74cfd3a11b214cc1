-- Active templates with their true asset counts and current usage.
WITH assets AS (
    SELECT template_id, count(*) AS a, count_if(is_print_ready) AS r, bool_and(is_print_ready) AS ready
    FROM design_assets GROUP BY template_id
), usage AS (
    SELECT template_id, count(DISTINCT card_id) AS n
    FROM card_designs WHERE is_current AND approval_status = 'APPROVED' GROUP BY template_id
)
SELECT t.template_id, t.template_name, t.display_name, t.version, t.description, t.category, t.tags,
       t.primary_color, t.secondary_color, t.base_image_url, t.thumbnail_url, t.is_dark_theme, t.is_default,
       t.compatible_product_classes, t.compatible_networks, t.download_count,
       CAST(coalesce(a.a, 0) AS BIGINT) AS total_assets,
       CAST(coalesce(a.r, 0) AS BIGINT) AS print_ready_assets,
       a.ready AS is_fully_print_ready,
       CAST(coalesce(u.n, 0) AS BIGINT) AS cards_currently_using,
       t.created_at, t.updated_at
FROM design_templates t
LEFT JOIN assets a ON a.template_id = t.template_id
LEFT JOIN usage u ON u.template_id = t.template_id
WHERE t.is_active
