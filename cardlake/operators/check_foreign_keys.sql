-- Rows whose reference points to no parent row.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'cards', CAST(card_id AS VARCHAR), 'fk:customer_id' FROM cards ch WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = ch.customer_id)
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'fk:card_type_id' FROM cards ch WHERE card_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_types p WHERE p.card_type_id = ch.card_type_id)
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'fk:card_id' FROM card_accounts ch WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.card_id = ch.card_id)
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'fk:card_id' FROM card_limits ch WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.card_id = ch.card_id)
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'fk:card_id' FROM card_transactions ch WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.card_id = ch.card_id)
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'fk:account_id' FROM card_transactions ch WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_accounts p WHERE p.account_id = ch.account_id)
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'fk:template_id' FROM design_assets ch WHERE template_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM design_templates p WHERE p.template_id = ch.template_id)
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'fk:card_id' FROM card_designs ch WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.card_id = ch.card_id)
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'fk:template_id' FROM card_designs ch WHERE template_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM design_templates p WHERE p.template_id = ch.template_id)
) AS v(table_name, record_id, rule)
