-- Rows with nulls in columns declared not null.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:customer_id' AS rule FROM customers WHERE customer_id IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:first_name' AS rule FROM customers WHERE first_name IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:last_name' AS rule FROM customers WHERE last_name IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:full_name' AS rule FROM customers WHERE full_name IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:email' AS rule FROM customers WHERE email IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:date_of_birth' AS rule FROM customers WHERE date_of_birth IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:taxpayer_id' AS rule FROM customers WHERE taxpayer_id IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:nationality' AS rule FROM customers WHERE nationality IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:kyc_status' AS rule FROM customers WHERE kyc_status IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM customers WHERE status IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:onboarded_at' AS rule FROM customers WHERE onboarded_at IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM customers WHERE created_at IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM customers WHERE updated_at IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:card_type_id' AS rule FROM card_types WHERE card_type_id IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:type_name' AS rule FROM card_types WHERE type_name IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:product_class' AS rule FROM card_types WHERE product_class IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:network' AS rule FROM card_types WHERE network IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:tier' AS rule FROM card_types WHERE tier IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:annual_fee' AS rule FROM card_types WHERE annual_fee IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:is_active' AS rule FROM card_types WHERE is_active IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_types WHERE created_at IS NULL
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM card_types WHERE updated_at IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM cards WHERE card_id IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:customer_id' AS rule FROM cards WHERE customer_id IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_type_id' AS rule FROM cards WHERE card_type_id IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:masked_pan' AS rule FROM cards WHERE masked_pan IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_holder_name' AS rule FROM cards WHERE card_holder_name IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expiry_month' AS rule FROM cards WHERE expiry_month IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expiry_year' AS rule FROM cards WHERE expiry_year IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:last_four_digits' AS rule FROM cards WHERE last_four_digits IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expires_at' AS rule FROM cards WHERE expires_at IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_format' AS rule FROM cards WHERE card_format IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_contactless' AS rule FROM cards WHERE is_contactless IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_online_enabled' AS rule FROM cards WHERE is_online_enabled IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_international' AS rule FROM cards WHERE is_international IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM cards WHERE status IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:issued_at' AS rule FROM cards WHERE issued_at IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM cards WHERE created_at IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM cards WHERE updated_at IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:account_id' AS rule FROM card_accounts WHERE account_id IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM card_accounts WHERE card_id IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:currency' AS rule FROM card_accounts WHERE currency IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:balance' AS rule FROM card_accounts WHERE balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:credit_limit' AS rule FROM card_accounts WHERE credit_limit IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:available_balance' AS rule FROM card_accounts WHERE available_balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:pending_amount' AS rule FROM card_accounts WHERE pending_amount IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:statement_balance' AS rule FROM card_accounts WHERE statement_balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:minimum_payment' AS rule FROM card_accounts WHERE minimum_payment IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM card_accounts WHERE updated_at IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:limit_id' AS rule FROM card_limits WHERE limit_id IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM card_limits WHERE card_id IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:daily_purchase_limit' AS rule FROM card_limits WHERE daily_purchase_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:monthly_purchase_limit' AS rule FROM card_limits WHERE monthly_purchase_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:daily_withdrawal_limit' AS rule FROM card_limits WHERE daily_withdrawal_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:monthly_withdrawal_limit' AS rule FROM card_limits WHERE monthly_withdrawal_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:online_transaction_limit' AS rule FROM card_limits WHERE online_transaction_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:contactless_limit' AS rule FROM card_limits WHERE contactless_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:international_daily_limit' AS rule FROM card_limits WHERE international_daily_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:single_transaction_limit' AS rule FROM card_limits WHERE single_transaction_limit IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:set_by' AS rule FROM card_limits WHERE set_by IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:is_temporary' AS rule FROM card_limits WHERE is_temporary IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_limits WHERE created_at IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM card_limits WHERE updated_at IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:transaction_id' AS rule FROM card_transactions WHERE transaction_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM card_transactions WHERE card_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:account_id' AS rule FROM card_transactions WHERE account_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:transaction_type' AS rule FROM card_transactions WHERE transaction_type IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:amount' AS rule FROM card_transactions WHERE amount IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:billing_currency' AS rule FROM card_transactions WHERE billing_currency IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM card_transactions WHERE status IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_online' AS rule FROM card_transactions WHERE is_online IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_international' AS rule FROM card_transactions WHERE is_international IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_contactless' AS rule FROM card_transactions WHERE is_contactless IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:installments' AS rule FROM card_transactions WHERE installments IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:authorized_at' AS rule FROM card_transactions WHERE authorized_at IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_transactions WHERE created_at IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:template_id' AS rule FROM design_templates WHERE template_id IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:template_name' AS rule FROM design_templates WHERE template_name IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:display_name' AS rule FROM design_templates WHERE display_name IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:version' AS rule FROM design_templates WHERE version IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:compatible_product_classes' AS rule FROM design_templates WHERE compatible_product_classes IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:compatible_networks' AS rule FROM design_templates WHERE compatible_networks IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:base_image_url' AS rule FROM design_templates WHERE base_image_url IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_dark_theme' AS rule FROM design_templates WHERE is_dark_theme IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_active' AS rule FROM design_templates WHERE is_active IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_default' AS rule FROM design_templates WHERE is_default IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:download_count' AS rule FROM design_templates WHERE download_count IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM design_templates WHERE created_at IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM design_templates WHERE updated_at IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_id' AS rule FROM design_assets WHERE asset_id IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:template_id' AS rule FROM design_assets WHERE template_id IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_name' AS rule FROM design_assets WHERE asset_name IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_type' AS rule FROM design_assets WHERE asset_type IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_url' AS rule FROM design_assets WHERE asset_url IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:file_format' AS rule FROM design_assets WHERE file_format IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:dpi' AS rule FROM design_assets WHERE dpi IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:color_profile' AS rule FROM design_assets WHERE color_profile IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:z_order' AS rule FROM design_assets WHERE z_order IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:is_print_ready' AS rule FROM design_assets WHERE is_print_ready IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM design_assets WHERE created_at IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM design_assets WHERE updated_at IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:design_id' AS rule FROM card_designs WHERE design_id IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM card_designs WHERE card_id IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:template_id' AS rule FROM card_designs WHERE template_id IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:is_current' AS rule FROM card_designs WHERE is_current IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:approval_status' AS rule FROM card_designs WHERE approval_status IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:assigned_at' AS rule FROM card_designs WHERE assigned_at IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:render_version' AS rule FROM card_designs WHERE render_version IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_designs WHERE created_at IS NULL
) AS v(table_name, record_id, rule)
