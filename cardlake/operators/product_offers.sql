WITH income(income_range, low) AS (VALUES ('BELOW_1K', 0), ('1K_3K', 1000), ('3K_5K', 3000), ('5K_10K', 5000), ('10K_20K', 10000), ('ABOVE_20K', 20000))
SELECT customer_id, card_type_id, type_name, product_class, annual_fee
FROM customers c LEFT JOIN income USING (income_range), card_types p
WHERE kyc_status = 'APPROVED' AND status = 'ACTIVE' AND is_active
  AND (minimum_income IS NULL OR low >= minimum_income) AND (minimum_credit_score IS NULL OR credit_score >= minimum_credit_score)
  AND NOT EXISTS (SELECT 1 FROM cards k WHERE k.customer_id = c.customer_id AND k.card_type_id = p.card_type_id)
