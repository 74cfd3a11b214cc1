-- Rows whose primary or unique key value occurs more than once.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers', CAST(customer_id AS VARCHAR), 'unique:customer_id' FROM customers WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'unique:email' FROM customers WHERE email IS NOT NULL AND (lower(rtrim(email))) IN (SELECT (lower(rtrim(email))) FROM customers WHERE email IS NOT NULL GROUP BY lower(rtrim(email)) HAVING count(*) > 1)
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'unique:taxpayer_id' FROM customers WHERE taxpayer_id IS NOT NULL AND (lower(rtrim(taxpayer_id))) IN (SELECT (lower(rtrim(taxpayer_id))) FROM customers WHERE taxpayer_id IS NOT NULL GROUP BY lower(rtrim(taxpayer_id)) HAVING count(*) > 1)
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'unique:card_type_id' FROM card_types WHERE card_type_id IN (SELECT card_type_id FROM card_types WHERE card_type_id IS NOT NULL GROUP BY card_type_id HAVING count(*) > 1)
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'unique:type_name' FROM card_types WHERE type_name IS NOT NULL AND (lower(rtrim(type_name))) IN (SELECT (lower(rtrim(type_name))) FROM card_types WHERE type_name IS NOT NULL GROUP BY lower(rtrim(type_name)) HAVING count(*) > 1)
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'unique:card_id' FROM cards WHERE card_id IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL GROUP BY card_id HAVING count(*) > 1)
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'unique:account_id' FROM card_accounts WHERE account_id IN (SELECT account_id FROM card_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'unique:card_id' FROM card_accounts WHERE card_id IS NOT NULL AND (lower(rtrim(card_id))) IN (SELECT (lower(rtrim(card_id))) FROM card_accounts WHERE card_id IS NOT NULL GROUP BY lower(rtrim(card_id)) HAVING count(*) > 1)
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'unique:limit_id' FROM card_limits WHERE limit_id IN (SELECT limit_id FROM card_limits WHERE limit_id IS NOT NULL GROUP BY limit_id HAVING count(*) > 1)
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'unique:card_id' FROM card_limits WHERE card_id IS NOT NULL AND (lower(rtrim(card_id))) IN (SELECT (lower(rtrim(card_id))) FROM card_limits WHERE card_id IS NOT NULL GROUP BY lower(rtrim(card_id)) HAVING count(*) > 1)
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'unique:transaction_id' FROM card_transactions WHERE transaction_id IN (SELECT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'unique:template_id' FROM design_templates WHERE template_id IN (SELECT template_id FROM design_templates WHERE template_id IS NOT NULL GROUP BY template_id HAVING count(*) > 1)
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'unique:template_name+version' FROM design_templates WHERE template_name IS NOT NULL AND version IS NOT NULL AND (lower(rtrim(template_name)), version) IN (SELECT (lower(rtrim(template_name)), version) FROM design_templates WHERE template_name IS NOT NULL AND version IS NOT NULL GROUP BY lower(rtrim(template_name)), version HAVING count(*) > 1)
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'unique:asset_id' FROM design_assets WHERE asset_id IN (SELECT asset_id FROM design_assets WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) > 1)
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'unique:design_id' FROM card_designs WHERE design_id IN (SELECT design_id FROM card_designs WHERE design_id IS NOT NULL GROUP BY design_id HAVING count(*) > 1)
) AS v(table_name, record_id, rule)
