-- Every data-quality violation of the nine entity tables.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:customer_id' AS rule FROM customers WHERE customer_id IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:first_name' AS rule FROM customers WHERE first_name IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:first_name' FROM customers WHERE length(first_name) > 100
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:last_name' AS rule FROM customers WHERE last_name IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:last_name' FROM customers WHERE length(last_name) > 100
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:full_name' AS rule FROM customers WHERE full_name IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:email' AS rule FROM customers WHERE email IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:email' FROM customers WHERE length(email) > 255
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:phone' FROM customers WHERE length(phone) > 20
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:date_of_birth' AS rule FROM customers WHERE date_of_birth IS NULL
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:taxpayer_id' AS rule FROM customers WHERE taxpayer_id IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:taxpayer_id' FROM customers WHERE length(taxpayer_id) > 20
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:nationality' AS rule FROM customers WHERE nationality IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:nationality' FROM customers WHERE length(nationality) > 2
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:gender' FROM customers WHERE length(gender) > 1
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:gender' FROM customers WHERE gender NOT IN ('M', 'F', 'X')
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:income_range' FROM customers WHERE length(income_range) > 30
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:income_range' FROM customers WHERE income_range NOT IN ('BELOW_1K', '1K_3K', '3K_5K', '5K_10K', '10K_20K', 'ABOVE_20K')
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'range:credit_score' FROM customers WHERE credit_score < 0 OR credit_score > 1000
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:kyc_status' AS rule FROM customers WHERE kyc_status IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:kyc_status' FROM customers WHERE length(kyc_status) > 20
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:kyc_status' FROM customers WHERE kyc_status NOT IN ('PENDING', 'IN_REVIEW', 'APPROVED', 'REJECTED')
UNION
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM customers WHERE status IS NULL
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'width:status' FROM customers WHERE length(status) > 20
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:status' FROM customers WHERE status NOT IN ('ACTIVE', 'SUSPENDED', 'CLOSED', 'BLOCKED')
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
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:type_name' FROM card_types WHERE length(type_name) > 50
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:product_class' AS rule FROM card_types WHERE product_class IS NULL
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:product_class' FROM card_types WHERE length(product_class) > 10
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:product_class' FROM card_types WHERE product_class NOT IN ('CREDIT', 'DEBIT', 'PREPAID')
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:network' AS rule FROM card_types WHERE network IS NULL
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:network' FROM card_types WHERE length(network) > 20
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:network' FROM card_types WHERE network NOT IN ('VISA', 'MASTERCARD', 'ELO', 'AMEX', 'HIPERCARD')
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:tier' AS rule FROM card_types WHERE tier IS NULL
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'width:tier' FROM card_types WHERE length(tier) > 20
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:tier' FROM card_types WHERE tier NOT IN ('STANDARD', 'GOLD', 'PLATINUM', 'BLACK', 'INFINITE')
UNION
SELECT 'card_types' AS table_name, CAST(card_type_id AS VARCHAR) AS record_id, 'required:annual_fee' AS rule FROM card_types WHERE annual_fee IS NULL
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'range:minimum_credit_score' FROM card_types WHERE minimum_credit_score < 0 OR minimum_credit_score > 1000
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
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:masked_pan' FROM cards WHERE length(masked_pan) > 19
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_holder_name' AS rule FROM cards WHERE card_holder_name IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:card_holder_name' FROM cards WHERE length(card_holder_name) > 100
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expiry_month' AS rule FROM cards WHERE expiry_month IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'range:expiry_month' FROM cards WHERE expiry_month < 1 OR expiry_month > 12
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expiry_year' AS rule FROM cards WHERE expiry_year IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'range:expiry_year' FROM cards WHERE expiry_year < 2020
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:last_four_digits' AS rule FROM cards WHERE last_four_digits IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:expires_at' AS rule FROM cards WHERE expires_at IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:card_format' AS rule FROM cards WHERE card_format IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:card_format' FROM cards WHERE length(card_format) > 10
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'enum:card_format' FROM cards WHERE card_format NOT IN ('PHYSICAL', 'VIRTUAL', 'BOTH')
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_contactless' AS rule FROM cards WHERE is_contactless IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_online_enabled' AS rule FROM cards WHERE is_online_enabled IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:is_international' AS rule FROM cards WHERE is_international IS NULL
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM cards WHERE status IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:status' FROM cards WHERE length(status) > 30
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'enum:status' FROM cards WHERE status NOT IN ('PENDING_ACTIVATION', 'ACTIVE', 'BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'EXPIRED', 'CANCELLED', 'LOST', 'STOLEN')
UNION
SELECT 'cards' AS table_name, CAST(card_id AS VARCHAR) AS record_id, 'required:issued_at' AS rule FROM cards WHERE issued_at IS NULL
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'width:cancellation_reason' FROM cards WHERE length(cancellation_reason) > 255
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
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'width:currency' FROM card_accounts WHERE length(currency) > 3
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:balance' AS rule FROM card_accounts WHERE balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:credit_limit' AS rule FROM card_accounts WHERE credit_limit IS NULL
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'range:credit_limit' FROM card_accounts WHERE credit_limit < 0
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:available_balance' AS rule FROM card_accounts WHERE available_balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:pending_amount' AS rule FROM card_accounts WHERE pending_amount IS NULL
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'range:pending_amount' FROM card_accounts WHERE pending_amount < 0
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:statement_balance' AS rule FROM card_accounts WHERE statement_balance IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:minimum_payment' AS rule FROM card_accounts WHERE minimum_payment IS NULL
UNION
SELECT 'card_accounts' AS table_name, CAST(account_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM card_accounts WHERE updated_at IS NULL
UNION
SELECT 'card_accounts', CAST(account_id AS VARCHAR), 'available_within_limit' FROM card_accounts WHERE available_balance > credit_limit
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
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'width:set_by' FROM card_limits WHERE length(set_by) > 20
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'enum:set_by' FROM card_limits WHERE set_by NOT IN ('SYSTEM', 'CUSTOMER', 'RISK_ANALYST')
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:is_temporary' AS rule FROM card_limits WHERE is_temporary IS NULL
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'width:reason' FROM card_limits WHERE length(reason) > 255
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_limits WHERE created_at IS NULL
UNION
SELECT 'card_limits' AS table_name, CAST(limit_id AS VARCHAR) AS record_id, 'required:updated_at' AS rule FROM card_limits WHERE updated_at IS NULL
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'daily_within_monthly_purchase' FROM card_limits WHERE daily_purchase_limit > monthly_purchase_limit
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'daily_within_monthly_withdrawal' FROM card_limits WHERE daily_withdrawal_limit > monthly_withdrawal_limit
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'single_within_daily_purchase' FROM card_limits WHERE single_transaction_limit > daily_purchase_limit
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:transaction_id' AS rule FROM card_transactions WHERE transaction_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:card_id' AS rule FROM card_transactions WHERE card_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:account_id' AS rule FROM card_transactions WHERE account_id IS NULL
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:authorization_code' FROM card_transactions WHERE length(authorization_code) > 20
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:external_reference' FROM card_transactions WHERE length(external_reference) > 100
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:transaction_type' AS rule FROM card_transactions WHERE transaction_type IS NULL
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:transaction_type' FROM card_transactions WHERE length(transaction_type) > 30
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'enum:transaction_type' FROM card_transactions WHERE transaction_type NOT IN ('PURCHASE', 'REFUND', 'CASH_WITHDRAWAL', 'BALANCE_LOAD', 'FEE', 'REVERSAL', 'CHARGEBACK', 'INTEREST', 'CASH_ADVANCE')
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:amount' AS rule FROM card_transactions WHERE amount IS NULL
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:original_currency' FROM card_transactions WHERE length(original_currency) > 3
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:billing_currency' AS rule FROM card_transactions WHERE billing_currency IS NULL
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
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:status' AS rule FROM card_transactions WHERE status IS NULL
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:status' FROM card_transactions WHERE length(status) > 20
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'enum:status' FROM card_transactions WHERE status NOT IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DECLINED', 'CANCELLED', 'DISPUTED')
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'width:decline_reason' FROM card_transactions WHERE length(decline_reason) > 100
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_online' AS rule FROM card_transactions WHERE is_online IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_international' AS rule FROM card_transactions WHERE is_international IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:is_contactless' AS rule FROM card_transactions WHERE is_contactless IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:installments' AS rule FROM card_transactions WHERE installments IS NULL
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'range:installments' FROM card_transactions WHERE installments < 1 OR installments > 24
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:authorized_at' AS rule FROM card_transactions WHERE authorized_at IS NULL
UNION
SELECT 'card_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_transactions WHERE created_at IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:template_id' AS rule FROM design_templates WHERE template_id IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:template_name' AS rule FROM design_templates WHERE template_name IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:template_name' FROM design_templates WHERE length(template_name) > 100
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:display_name' AS rule FROM design_templates WHERE display_name IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:display_name' FROM design_templates WHERE length(display_name) > 100
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:version' AS rule FROM design_templates WHERE version IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:compatible_product_classes' AS rule FROM design_templates WHERE compatible_product_classes IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:compatible_networks' AS rule FROM design_templates WHERE compatible_networks IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:primary_color' FROM design_templates WHERE length(primary_color) > 7
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:secondary_color' FROM design_templates WHERE length(secondary_color) > 7
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:base_image_url' AS rule FROM design_templates WHERE base_image_url IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:base_image_url' FROM design_templates WHERE length(base_image_url) > 500
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:thumbnail_url' FROM design_templates WHERE length(thumbnail_url) > 500
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_dark_theme' AS rule FROM design_templates WHERE is_dark_theme IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:category' FROM design_templates WHERE length(category) > 50
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'enum:category' FROM design_templates WHERE category NOT IN ('CLASSIC', 'NATURE', 'SPORTS', 'ART', 'GRADIENT', 'PATTERN', 'CUSTOM', 'LIMITED_EDITION')
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_active' AS rule FROM design_templates WHERE is_active IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:is_default' AS rule FROM design_templates WHERE is_default IS NULL
UNION
SELECT 'design_templates' AS table_name, CAST(template_id AS VARCHAR) AS record_id, 'required:download_count' AS rule FROM design_templates WHERE download_count IS NULL
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'width:created_by' FROM design_templates WHERE length(created_by) > 100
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
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_name' FROM design_assets WHERE length(asset_name) > 100
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_type' AS rule FROM design_assets WHERE asset_type IS NULL
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_type' FROM design_assets WHERE length(asset_type) > 30
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:asset_type' FROM design_assets WHERE asset_type NOT IN ('BACKGROUND', 'LOGO', 'ICON', 'OVERLAY', 'TEXTURE', 'SIGNATURE_STRIP', 'CHIP_AREA', 'HOLOGRAM')
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:asset_url' AS rule FROM design_assets WHERE asset_url IS NULL
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:asset_url' FROM design_assets WHERE length(asset_url) > 500
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:cdn_url' FROM design_assets WHERE length(cdn_url) > 500
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:file_format' AS rule FROM design_assets WHERE file_format IS NULL
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:file_format' FROM design_assets WHERE length(file_format) > 10
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:file_format' FROM design_assets WHERE file_format NOT IN ('PNG', 'SVG', 'JPEG', 'WEBP', 'PDF')
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:dpi' AS rule FROM design_assets WHERE dpi IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:color_profile' AS rule FROM design_assets WHERE color_profile IS NULL
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:color_profile' FROM design_assets WHERE length(color_profile) > 10
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:color_profile' FROM design_assets WHERE color_profile NOT IN ('sRGB', 'CMYK', 'P3')
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:z_order' AS rule FROM design_assets WHERE z_order IS NULL
UNION
SELECT 'design_assets' AS table_name, CAST(asset_id AS VARCHAR) AS record_id, 'required:is_print_ready' AS rule FROM design_assets WHERE is_print_ready IS NULL
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:checksum_sha256' FROM design_assets WHERE length(checksum_sha256) > 64
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'width:uploaded_by' FROM design_assets WHERE length(uploaded_by) > 100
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
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:custom_name_text' FROM card_designs WHERE length(custom_name_text) > 26
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:custom_color' FROM card_designs WHERE length(custom_color) > 7
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:monogram' FROM card_designs WHERE length(monogram) > 2
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:font_preference' FROM card_designs WHERE length(font_preference) > 30
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:is_current' AS rule FROM card_designs WHERE is_current IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:approval_status' AS rule FROM card_designs WHERE approval_status IS NULL
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:approval_status' FROM card_designs WHERE length(approval_status) > 20
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'enum:approval_status' FROM card_designs WHERE approval_status NOT IN ('PENDING', 'APPROVED', 'REJECTED', 'CANCELLED')
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:rejection_reason' FROM card_designs WHERE length(rejection_reason) > 255
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:assigned_at' AS rule FROM card_designs WHERE assigned_at IS NULL
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'width:render_url' FROM card_designs WHERE length(render_url) > 500
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:render_version' AS rule FROM card_designs WHERE render_version IS NULL
UNION
SELECT 'card_designs' AS table_name, CAST(design_id AS VARCHAR) AS record_id, 'required:created_at' AS rule FROM card_designs WHERE created_at IS NULL
UNION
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
UNION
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
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'one_current_design' FROM card_designs WHERE is_current AND card_id IN (SELECT card_id FROM card_designs WHERE is_current GROUP BY card_id HAVING count(*) > 1)
) AS v(table_name, record_id, rule)
