-- Text values longer than their declared width, counted in code points.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:first_name' FROM customers WHERE length(first_name) > 100
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:last_name' FROM customers WHERE length(last_name) > 100
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:email' FROM customers WHERE length(email) > 255
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:phone' FROM customers WHERE length(phone) > 20
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:taxpayer_id' FROM customers WHERE length(taxpayer_id) > 20
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:nationality' FROM customers WHERE length(nationality) > 2
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:gender' FROM customers WHERE length(gender) > 1
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:income_range' FROM customers WHERE length(income_range) > 30
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:kyc_status' FROM customers WHERE length(kyc_status) > 20
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:status' FROM customers WHERE length(status) > 20
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:type_name' FROM card_types WHERE length(type_name) > 50
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:product_class' FROM card_types WHERE length(product_class) > 10
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:network' FROM card_types WHERE length(network) > 20
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:tier' FROM card_types WHERE length(tier) > 20
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:masked_pan' FROM cards WHERE length(masked_pan) > 19
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:card_holder_name' FROM cards WHERE length(card_holder_name) > 100
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:card_format' FROM cards WHERE length(card_format) > 10
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:status' FROM cards WHERE length(status) > 30
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:cancellation_reason' FROM cards WHERE length(cancellation_reason) > 255
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'width:currency' FROM card_accounts WHERE length(currency) > 3
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'width:set_by' FROM card_limits WHERE length(set_by) > 20
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'width:reason' FROM card_limits WHERE length(reason) > 255
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:authorization_code' FROM card_transactions WHERE length(authorization_code) > 20
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:external_reference' FROM card_transactions WHERE length(external_reference) > 100
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:transaction_type' FROM card_transactions WHERE length(transaction_type) > 30
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:original_currency' FROM card_transactions WHERE length(original_currency) > 3
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:billing_currency' FROM card_transactions WHERE length(billing_currency) > 3
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:merchant_name' FROM card_transactions WHERE length(merchant_name) > 255
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:merchant_id' FROM card_transactions WHERE length(merchant_id) > 50
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:merchant_category_code' FROM card_transactions WHERE length(merchant_category_code) > 4
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:merchant_city' FROM card_transactions WHERE length(merchant_city) > 100
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:merchant_country' FROM card_transactions WHERE length(merchant_country) > 2
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:status' FROM card_transactions WHERE length(status) > 20
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:decline_reason' FROM card_transactions WHERE length(decline_reason) > 100
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:template_name' FROM design_templates WHERE length(template_name) > 100
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:display_name' FROM design_templates WHERE length(display_name) > 100
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:primary_color' FROM design_templates WHERE length(primary_color) > 7
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:secondary_color' FROM design_templates WHERE length(secondary_color) > 7
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:base_image_url' FROM design_templates WHERE length(base_image_url) > 500
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:thumbnail_url' FROM design_templates WHERE length(thumbnail_url) > 500
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:category' FROM design_templates WHERE length(category) > 50
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:created_by' FROM design_templates WHERE length(created_by) > 100
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_name' FROM design_assets WHERE length(asset_name) > 100
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_type' FROM design_assets WHERE length(asset_type) > 30
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_url' FROM design_assets WHERE length(asset_url) > 500
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:cdn_url' FROM design_assets WHERE length(cdn_url) > 500
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:file_format' FROM design_assets WHERE length(file_format) > 10
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:color_profile' FROM design_assets WHERE length(color_profile) > 10
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:checksum_sha256' FROM design_assets WHERE length(checksum_sha256) > 64
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:uploaded_by' FROM design_assets WHERE length(uploaded_by) > 100
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:custom_name_text' FROM card_designs WHERE length(custom_name_text) > 26
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:custom_color' FROM card_designs WHERE length(custom_color) > 7
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:monogram' FROM card_designs WHERE length(monogram) > 2
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:font_preference' FROM card_designs WHERE length(font_preference) > 30
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:approval_status' FROM card_designs WHERE length(approval_status) > 20
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:rejection_reason' FROM card_designs WHERE length(rejection_reason) > 255
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:render_url' FROM card_designs WHERE length(render_url) > 500
) AS v(table_name, record_id, rule)
