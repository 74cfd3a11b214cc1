-- Proposed deletes refused by non-cascading references that still have children.
SELECT DISTINCT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'cards.customer_id' AS blocked_by
FROM customers WHERE status = 'CLOSED' AND customer_id IN (SELECT customer_id FROM cards)
UNION
SELECT DISTINCT 'card_types', CAST(card_type_id AS VARCHAR), 'cards.card_type_id'
FROM card_types WHERE NOT is_active AND card_type_id IN (SELECT card_type_id FROM cards)
UNION
SELECT DISTINCT 'design_templates', template_id, 'card_designs.template_id'
FROM design_templates WHERE NOT is_active AND template_id IN (SELECT template_id FROM card_designs)
UNION
SELECT DISTINCT 'cards', card_id, 'card_transactions.card_id'
FROM cards WHERE status = 'CANCELLED' AND card_id IN (SELECT card_id FROM card_transactions)
UNION
SELECT DISTINCT 'cards', c.card_id, 'card_transactions.account_id'
FROM cards c JOIN card_accounts a ON a.card_id = c.card_id
WHERE c.status = 'CANCELLED' AND a.account_id IN (SELECT account_id FROM card_transactions)
