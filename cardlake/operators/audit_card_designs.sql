-- Design audit of an assignment run: retired current designs and new pending designs.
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
),
verdict AS (
    SELECT request_id, card_id, code, requested_at, template_id, custom_name_text, custom_color, monogram,
           code IS NULL AND coalesce(length(custom_name_text) <= 26, true)
               AND coalesce(length(custom_color) <= 7, true) AND coalesce(length(monogram) <= 2, true) AS assigned
    FROM checked
),
newd AS (
    SELECT request_id, requested_at,
           lead(requested_at) OVER (PARTITION BY card_id ORDER BY requested_at, request_id) AS next_at,
           substr(md5('assign_card_designs:card_designs:' || CAST(request_id AS VARCHAR)), 1, 8) || '-' || substr(md5('assign_card_designs:card_designs:' || CAST(request_id AS VARCHAR)), 9, 4) || '-' || substr(md5('assign_card_designs:card_designs:' || CAST(request_id AS VARCHAR)), 13, 4) || '-' || substr(md5('assign_card_designs:card_designs:' || CAST(request_id AS VARCHAR)), 17, 4) || '-' || substr(md5('assign_card_designs:card_designs:' || CAST(request_id AS VARCHAR)), 21, 12) AS design_id,
           card_id AS card_id,
           template_id AS template_id,
           custom_name_text AS custom_name_text,
           custom_color AS custom_color,
           monogram AS monogram,
           CAST(NULL AS VARCHAR) AS font_preference,
           true AS is_current,
           CAST(NULL AS TIMESTAMPTZ) AS approved_at,
           'PENDING' AS approval_status,
           CAST(NULL AS VARCHAR) AS rejection_reason,
           requested_at AS assigned_at,
           CAST(NULL AS TIMESTAMPTZ) AS replaced_at,
           CAST(NULL AS VARCHAR) AS render_url,
           CAST(1 AS SMALLINT) AS render_version,
           CAST(NULL AS TIMESTAMPTZ) AS rendered_at,
           requested_at AS created_at
    FROM verdict WHERE assigned
),
firsts AS (SELECT card_id, min(requested_at) AS first_at FROM newd GROUP BY card_id),
existing AS (
    SELECT d.*, f.first_at AS retired_at FROM card_designs d JOIN firsts f ON f.card_id = d.card_id
    WHERE d.is_current
),
chained AS (SELECT n.*, n.next_at AS retired_at FROM newd n WHERE n.next_at IS NOT NULL)
SELECT 'design' AS schema_name, 'card_designs' AS table_name, 'UPDATE' AS operation, x.design_id AS record_id,
       '{' || concat_ws(',', CASE WHEN x.design_id IS NOT NULL THEN '"design_id":' || to_json(x.design_id) END,
        CASE WHEN x.card_id IS NOT NULL THEN '"card_id":' || to_json(x.card_id) END,
        CASE WHEN x.template_id IS NOT NULL THEN '"template_id":' || to_json(x.template_id) END,
        CASE WHEN x.custom_name_text IS NOT NULL THEN '"custom_name_text":' || to_json(x.custom_name_text) END,
        CASE WHEN x.custom_color IS NOT NULL THEN '"custom_color":' || to_json(x.custom_color) END,
        CASE WHEN x.monogram IS NOT NULL THEN '"monogram":' || to_json(x.monogram) END,
        CASE WHEN x.font_preference IS NOT NULL THEN '"font_preference":' || to_json(x.font_preference) END,
        CASE WHEN x.is_current IS NOT NULL THEN '"is_current":' || CASE WHEN x.is_current THEN 'true' ELSE 'false' END END,
        CASE WHEN x.approved_at IS NOT NULL THEN '"approved_at":' || '"' || strftime(x.approved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.approval_status IS NOT NULL THEN '"approval_status":' || to_json(x.approval_status) END,
        CASE WHEN x.rejection_reason IS NOT NULL THEN '"rejection_reason":' || to_json(x.rejection_reason) END,
        CASE WHEN x.assigned_at IS NOT NULL THEN '"assigned_at":' || '"' || strftime(x.assigned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.replaced_at IS NOT NULL THEN '"replaced_at":' || '"' || strftime(x.replaced_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.render_url IS NOT NULL THEN '"render_url":' || to_json(x.render_url) END,
        CASE WHEN x.render_version IS NOT NULL THEN '"render_version":' || CAST(x.render_version AS VARCHAR) END,
        CASE WHEN x.rendered_at IS NOT NULL THEN '"rendered_at":' || '"' || strftime(x.rendered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(x.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS old_values,
       '{' || concat_ws(',', CASE WHEN x.design_id IS NOT NULL THEN '"design_id":' || to_json(x.design_id) END,
        CASE WHEN x.card_id IS NOT NULL THEN '"card_id":' || to_json(x.card_id) END,
        CASE WHEN x.template_id IS NOT NULL THEN '"template_id":' || to_json(x.template_id) END,
        CASE WHEN x.custom_name_text IS NOT NULL THEN '"custom_name_text":' || to_json(x.custom_name_text) END,
        CASE WHEN x.custom_color IS NOT NULL THEN '"custom_color":' || to_json(x.custom_color) END,
        CASE WHEN x.monogram IS NOT NULL THEN '"monogram":' || to_json(x.monogram) END,
        CASE WHEN x.font_preference IS NOT NULL THEN '"font_preference":' || to_json(x.font_preference) END,
        CASE WHEN false IS NOT NULL THEN '"is_current":' || CASE WHEN false THEN 'true' ELSE 'false' END END,
        CASE WHEN x.approved_at IS NOT NULL THEN '"approved_at":' || '"' || strftime(x.approved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.approval_status IS NOT NULL THEN '"approval_status":' || to_json(x.approval_status) END,
        CASE WHEN x.rejection_reason IS NOT NULL THEN '"rejection_reason":' || to_json(x.rejection_reason) END,
        CASE WHEN x.assigned_at IS NOT NULL THEN '"assigned_at":' || '"' || strftime(x.assigned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.retired_at IS NOT NULL THEN '"replaced_at":' || '"' || strftime(x.retired_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.render_url IS NOT NULL THEN '"render_url":' || to_json(x.render_url) END,
        CASE WHEN x.render_version IS NOT NULL THEN '"render_version":' || CAST(x.render_version AS VARCHAR) END,
        CASE WHEN x.rendered_at IS NOT NULL THEN '"rendered_at":' || '"' || strftime(x.rendered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(x.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}' AS new_values,
       'SYSTEM' AS changed_by, x.retired_at AS changed_at
FROM existing x
UNION ALL
SELECT 'design', 'card_designs', 'INSERT', x.design_id, CAST(NULL AS VARCHAR),
       '{' || concat_ws(',', CASE WHEN x.design_id IS NOT NULL THEN '"design_id":' || to_json(x.design_id) END,
        CASE WHEN x.card_id IS NOT NULL THEN '"card_id":' || to_json(x.card_id) END,
        CASE WHEN x.template_id IS NOT NULL THEN '"template_id":' || to_json(x.template_id) END,
        CASE WHEN x.custom_name_text IS NOT NULL THEN '"custom_name_text":' || to_json(x.custom_name_text) END,
        CASE WHEN x.custom_color IS NOT NULL THEN '"custom_color":' || to_json(x.custom_color) END,
        CASE WHEN x.monogram IS NOT NULL THEN '"monogram":' || to_json(x.monogram) END,
        CASE WHEN x.font_preference IS NOT NULL THEN '"font_preference":' || to_json(x.font_preference) END,
        CASE WHEN x.is_current IS NOT NULL THEN '"is_current":' || CASE WHEN x.is_current THEN 'true' ELSE 'false' END END,
        CASE WHEN x.approved_at IS NOT NULL THEN '"approved_at":' || '"' || strftime(x.approved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.approval_status IS NOT NULL THEN '"approval_status":' || to_json(x.approval_status) END,
        CASE WHEN x.rejection_reason IS NOT NULL THEN '"rejection_reason":' || to_json(x.rejection_reason) END,
        CASE WHEN x.assigned_at IS NOT NULL THEN '"assigned_at":' || '"' || strftime(x.assigned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.replaced_at IS NOT NULL THEN '"replaced_at":' || '"' || strftime(x.replaced_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.render_url IS NOT NULL THEN '"render_url":' || to_json(x.render_url) END,
        CASE WHEN x.render_version IS NOT NULL THEN '"render_version":' || CAST(x.render_version AS VARCHAR) END,
        CASE WHEN x.rendered_at IS NOT NULL THEN '"rendered_at":' || '"' || strftime(x.rendered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(x.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}', 'SYSTEM', x.assigned_at
FROM newd x
UNION ALL
SELECT 'design', 'card_designs', 'UPDATE', x.design_id,
       '{' || concat_ws(',', CASE WHEN x.design_id IS NOT NULL THEN '"design_id":' || to_json(x.design_id) END,
        CASE WHEN x.card_id IS NOT NULL THEN '"card_id":' || to_json(x.card_id) END,
        CASE WHEN x.template_id IS NOT NULL THEN '"template_id":' || to_json(x.template_id) END,
        CASE WHEN x.custom_name_text IS NOT NULL THEN '"custom_name_text":' || to_json(x.custom_name_text) END,
        CASE WHEN x.custom_color IS NOT NULL THEN '"custom_color":' || to_json(x.custom_color) END,
        CASE WHEN x.monogram IS NOT NULL THEN '"monogram":' || to_json(x.monogram) END,
        CASE WHEN x.font_preference IS NOT NULL THEN '"font_preference":' || to_json(x.font_preference) END,
        CASE WHEN x.is_current IS NOT NULL THEN '"is_current":' || CASE WHEN x.is_current THEN 'true' ELSE 'false' END END,
        CASE WHEN x.approved_at IS NOT NULL THEN '"approved_at":' || '"' || strftime(x.approved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.approval_status IS NOT NULL THEN '"approval_status":' || to_json(x.approval_status) END,
        CASE WHEN x.rejection_reason IS NOT NULL THEN '"rejection_reason":' || to_json(x.rejection_reason) END,
        CASE WHEN x.assigned_at IS NOT NULL THEN '"assigned_at":' || '"' || strftime(x.assigned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.replaced_at IS NOT NULL THEN '"replaced_at":' || '"' || strftime(x.replaced_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.render_url IS NOT NULL THEN '"render_url":' || to_json(x.render_url) END,
        CASE WHEN x.render_version IS NOT NULL THEN '"render_version":' || CAST(x.render_version AS VARCHAR) END,
        CASE WHEN x.rendered_at IS NOT NULL THEN '"rendered_at":' || '"' || strftime(x.rendered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(x.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}',
       '{' || concat_ws(',', CASE WHEN x.design_id IS NOT NULL THEN '"design_id":' || to_json(x.design_id) END,
        CASE WHEN x.card_id IS NOT NULL THEN '"card_id":' || to_json(x.card_id) END,
        CASE WHEN x.template_id IS NOT NULL THEN '"template_id":' || to_json(x.template_id) END,
        CASE WHEN x.custom_name_text IS NOT NULL THEN '"custom_name_text":' || to_json(x.custom_name_text) END,
        CASE WHEN x.custom_color IS NOT NULL THEN '"custom_color":' || to_json(x.custom_color) END,
        CASE WHEN x.monogram IS NOT NULL THEN '"monogram":' || to_json(x.monogram) END,
        CASE WHEN x.font_preference IS NOT NULL THEN '"font_preference":' || to_json(x.font_preference) END,
        CASE WHEN false IS NOT NULL THEN '"is_current":' || CASE WHEN false THEN 'true' ELSE 'false' END END,
        CASE WHEN x.approved_at IS NOT NULL THEN '"approved_at":' || '"' || strftime(x.approved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.approval_status IS NOT NULL THEN '"approval_status":' || to_json(x.approval_status) END,
        CASE WHEN x.rejection_reason IS NOT NULL THEN '"rejection_reason":' || to_json(x.rejection_reason) END,
        CASE WHEN x.assigned_at IS NOT NULL THEN '"assigned_at":' || '"' || strftime(x.assigned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.retired_at IS NOT NULL THEN '"replaced_at":' || '"' || strftime(x.retired_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.render_url IS NOT NULL THEN '"render_url":' || to_json(x.render_url) END,
        CASE WHEN x.render_version IS NOT NULL THEN '"render_version":' || CAST(x.render_version AS VARCHAR) END,
        CASE WHEN x.rendered_at IS NOT NULL THEN '"rendered_at":' || '"' || strftime(x.rendered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END,
        CASE WHEN x.created_at IS NOT NULL THEN '"created_at":' || '"' || strftime(x.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' END) || '}', 'SYSTEM', x.retired_at
FROM chained x
