-- Values outside the declared value domains; matching is exact.
-- UNION removes repeated (table_name, record_id, rule) rows.
SELECT table_name, record_id, rule FROM (
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:gender' FROM customers WHERE gender NOT IN ('M', 'F', 'X')
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:income_range' FROM customers WHERE income_range NOT IN ('BELOW_1K', '1K_3K', '3K_5K', '5K_10K', '10K_20K', 'ABOVE_20K')
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:kyc_status' FROM customers WHERE kyc_status NOT IN ('PENDING', 'IN_REVIEW', 'APPROVED', 'REJECTED')
UNION
SELECT 'customers', CAST(customer_id AS VARCHAR), 'enum:status' FROM customers WHERE status NOT IN ('ACTIVE', 'SUSPENDED', 'CLOSED', 'BLOCKED')
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:product_class' FROM card_types WHERE product_class NOT IN ('CREDIT', 'DEBIT', 'PREPAID')
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:network' FROM card_types WHERE network NOT IN ('VISA', 'MASTERCARD', 'ELO', 'AMEX', 'HIPERCARD')
UNION
SELECT 'card_types', CAST(card_type_id AS VARCHAR), 'enum:tier' FROM card_types WHERE tier NOT IN ('STANDARD', 'GOLD', 'PLATINUM', 'BLACK', 'INFINITE')
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'enum:card_format' FROM cards WHERE card_format NOT IN ('PHYSICAL', 'VIRTUAL', 'BOTH')
UNION
SELECT 'cards', CAST(card_id AS VARCHAR), 'enum:status' FROM cards WHERE status NOT IN ('PENDING_ACTIVATION', 'ACTIVE', 'BLOCKED_TEMPORARY', 'BLOCKED_FRAUD', 'EXPIRED', 'CANCELLED', 'LOST', 'STOLEN')
UNION
SELECT 'card_limits', CAST(limit_id AS VARCHAR), 'enum:set_by' FROM card_limits WHERE set_by NOT IN ('SYSTEM', 'CUSTOMER', 'RISK_ANALYST')
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'enum:transaction_type' FROM card_transactions WHERE transaction_type NOT IN ('PURCHASE', 'REFUND', 'CASH_WITHDRAWAL', 'BALANCE_LOAD', 'FEE', 'REVERSAL', 'CHARGEBACK', 'INTEREST', 'CASH_ADVANCE')
UNION
SELECT 'card_transactions', CAST(transaction_id AS VARCHAR), 'enum:status' FROM card_transactions WHERE status NOT IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DECLINED', 'CANCELLED', 'DISPUTED')
UNION
SELECT 'design_templates', CAST(template_id AS VARCHAR), 'enum:category' FROM design_templates WHERE category NOT IN ('CLASSIC', 'NATURE', 'SPORTS', 'ART', 'GRADIENT', 'PATTERN', 'CUSTOM', 'LIMITED_EDITION')
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:asset_type' FROM design_assets WHERE asset_type NOT IN ('BACKGROUND', 'LOGO', 'ICON', 'OVERLAY', 'TEXTURE', 'SIGNATURE_STRIP', 'CHIP_AREA', 'HOLOGRAM')
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:file_format' FROM design_assets WHERE file_format NOT IN ('PNG', 'SVG', 'JPEG', 'WEBP', 'PDF')
UNION
SELECT 'design_assets', CAST(asset_id AS VARCHAR), 'enum:color_profile' FROM design_assets WHERE color_profile NOT IN ('sRGB', 'CMYK', 'P3')
UNION
SELECT 'card_designs', CAST(design_id AS VARCHAR), 'enum:approval_status' FROM card_designs WHERE approval_status NOT IN ('PENDING', 'APPROVED', 'REJECTED', 'CANCELLED')
) AS v(table_name, record_id, rule)
