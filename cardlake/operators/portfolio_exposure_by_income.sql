-- Credit exposure and prepaid balances summed by customer income range and customer status.
WITH per_customer AS (
    SELECT cu.customer_id, cu.income_range, cu.status AS customer_status,
           count(c.card_id) AS total_cards,
           coalesce(sum(CASE WHEN p.product_class = 'CREDIT' THEN a.credit_limit END), 0) AS l,
           coalesce(sum(CASE WHEN p.product_class = 'CREDIT' THEN a.balance END), 0) AS u,
           coalesce(sum(CASE WHEN p.product_class = 'CREDIT' THEN a.available_balance END), 0) AS av,
           coalesce(sum(CASE WHEN p.product_class = 'PREPAID' THEN a.balance END), 0) AS pb
    FROM customers cu
    LEFT JOIN cards c ON c.customer_id = cu.customer_id
    LEFT JOIN card_types p ON p.card_type_id = c.card_type_id
    LEFT JOIN card_accounts a ON a.card_id = c.card_id
    GROUP BY cu.customer_id, cu.income_range, cu.status
)
SELECT income_range, customer_status,
       CAST(count(*) AS BIGINT) AS customer_count,
       CAST(count_if(total_cards > 0) AS BIGINT) AS customers_with_cards,
       CAST(sum(l) AS DECIMAL(25,2)) AS total_credit_limit,
       CAST(sum(u) AS DECIMAL(25,2)) AS total_credit_utilized,
       CAST(sum(av) AS DECIMAL(25,2)) AS total_credit_available,
       CAST(sum(pb) AS DECIMAL(25,2)) AS total_prepaid_balance
FROM per_customer
GROUP BY income_range, customer_status
