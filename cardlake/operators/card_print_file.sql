WITH design AS (
  SELECT * FROM card_designs WHERE is_current QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY assigned_at DESC, design_id DESC) = 1
), artwork AS (
  SELECT template_id, bool_or(NOT is_print_ready OR dpi < 300) AS waits, list(asset_id ORDER BY z_order, asset_id) AS layers FROM design_assets GROUP BY template_id
), judged AS (
  SELECT c.card_id, d.design_id, coalesce(d.custom_name_text, c.card_holder_name) AS printed_name, coalesce(d.custom_color, t.primary_color) AS accent_color, a.layers,
         CASE WHEN d.design_id IS NULL THEN 'NO_DESIGN' WHEN d.approval_status IS DISTINCT FROM 'APPROVED' THEN 'NOT_APPROVED'
              WHEN a.template_id IS NULL THEN 'NO_ARTWORK' WHEN a.waits THEN 'ARTWORK_NOT_READY' ELSE 'READY' END AS outcome
  FROM cards c LEFT JOIN design d ON d.card_id = c.card_id LEFT JOIN artwork a ON a.template_id = d.template_id LEFT JOIN design_templates t ON t.template_id = d.template_id
  WHERE c.status = 'PENDING_ACTIVATION' AND c.card_format IN ('PHYSICAL', 'BOTH')
)
SELECT card_id, outcome, design_id, printed_name, accent_color, CASE WHEN outcome = 'READY' THEN layers END AS layers FROM judged
