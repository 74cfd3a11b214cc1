-- Distinct active cards and those showing an approved design, per product class, network and tier.
WITH report AS (
    SELECT c.card_id, p.product_class, p.network, p.tier, t.display_name AS template_name
    FROM cards c
    JOIN card_types p ON p.card_type_id = c.card_type_id
    JOIN card_accounts a ON a.card_id = c.card_id
    LEFT JOIN card_designs d ON d.card_id = c.card_id AND d.is_current AND d.approval_status = 'APPROVED'
    LEFT JOIN design_templates t ON t.template_id = d.template_id
    WHERE c.status = 'ACTIVE' AND c.expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT product_class, network, tier,
       CAST(count(DISTINCT card_id) AS BIGINT) AS active_cards,
       CAST(count(DISTINCT CASE WHEN template_name IS NOT NULL THEN card_id END) AS BIGINT) AS cards_with_design
FROM report
GROUP BY product_class, network, tier
