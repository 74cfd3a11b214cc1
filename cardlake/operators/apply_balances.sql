-- Accounts after applying the accepted holds and postings of bulk authorization.
WITH RECURSIVE
req AS (
    SELECT DISTINCT ON (request_id) request_id, requested_at, card_id,
           regexp_replace(amount, '^\s+|\s+$', '', 'g') AS t, amount AS raw_amount,
           coalesce(transaction_type, 'PURCHASE') AS ttype, coalesce(status, 'AUTHORIZED') AS rstatus,
           merchant_name, merchant_id, merchant_category_code, authorization_code, is_online,
           installments
    FROM auth_requests ORDER BY request_id, received_at
),
parsed AS (
    SELECT *, raw_amount IS NULL OR regexp_full_match(t, '-?[0-9]{1,13}(\.[0-9]{1,2})?') AS valid,
           CASE WHEN regexp_full_match(t, '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(t AS DECIMAL(18,2)) END AS amt,
           CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM req
),
acct AS (
    SELECT DISTINCT ON (card_id) card_id, CAST(available_balance AS DECIMAL(18,2)) AS a0,
           CAST(pending_amount AS DECIMAL(18,2)) AS p0, CAST(balance AS DECIMAL(18,2)) AS b0, credit_limit
    FROM card_accounts ORDER BY card_id, account_id
),
lim AS (
    SELECT DISTINCT ON (card_id) card_id, single_transaction_limit AS single_l, daily_purchase_limit AS daily_l,
           online_transaction_limit AS online_l
    FROM card_limits ORDER BY card_id, limit_id
),
lmin AS (SELECT card_id, min(single_transaction_limit) AS guard_l FROM card_limits GROUP BY card_id),
hist AS (
    SELECT * FROM card_transactions WHERE status IN ('AUTHORIZED', 'POSTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
),
seed AS (
    SELECT card_id, transaction_type, CAST(authorized_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(amount) AS spent
    FROM hist GROUP BY 1, 2, 3
),
ev AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.card_id ORDER BY p.requested_at, p.request_id) AS rn,
           c.card_id IS NOT NULL AS card_found, c.status AS card_status, a.card_id IS NOT NULL AS has_account,
           a.credit_limit, l.single_l, l.daily_l, l.online_l, m.guard_l, coalesce(s.spent, 0) AS seed,
           p.ttype IN ('PURCHASE', 'CASH_ADVANCE', 'CASH_WITHDRAWAL') AS spend,
           coalesce(p.amt IS NULL OR length(p.authorization_code) > 20 OR length(p.ttype) > 30
                    OR length(p.merchant_name) > 255 OR length(p.merchant_id) > 50
                    OR length(p.merchant_category_code) > 4 OR length(p.rstatus) > 20
                    OR p.ttype NOT IN ('PURCHASE', 'REFUND', 'CASH_WITHDRAWAL', 'BALANCE_LOAD', 'FEE', 'REVERSAL',
                                       'CHARGEBACK', 'INTEREST', 'CASH_ADVANCE')
                    OR p.rstatus NOT IN ('AUTHORIZED', 'POSTED', 'REVERSED', 'DECLINED', 'CANCELLED', 'DISPUTED')
                    OR p.installments < 1 OR p.installments > 24, false) AS rule_broken
    FROM parsed p
    LEFT JOIN cards c ON c.card_id = p.card_id
    LEFT JOIN acct a ON a.card_id = p.card_id
    LEFT JOIN lim l ON l.card_id = p.card_id
    LEFT JOIN lmin m ON m.card_id = p.card_id
    LEFT JOIN seed s ON s.card_id = p.card_id AND s.transaction_type = p.ttype AND s.day = p.day
),
steps AS (
    SELECT e.card_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS VARCHAR) AS outcome,
           CAST(NULL AS VARCHAR) AS decline_reason, CAST(NULL AS INTEGER) AS error_code,
           a.a0 AS av, a.p0 AS pe, a.b0 AS ba, CAST(NULL AS DATE) AS sday,
           CAST(0 AS DECIMAL(18,2)) AS sp_purchase, CAST(0 AS DECIMAL(18,2)) AS sp_advance,
           CAST(0 AS DECIMAL(18,2)) AS sp_withdrawal
    FROM (SELECT DISTINCT card_id FROM ev) e LEFT JOIN acct a ON a.card_id = e.card_id
    UNION ALL
    SELECT e.card_id, e.rn, e.request_id, d3.outcome, d3.reason_out, d3.code,
           CASE WHEN d3.accepted THEN d2.new_a ELSE s.av END,
           CASE WHEN d3.accepted THEN d2.new_p ELSE s.pe END,
           CASE WHEN d3.accepted THEN d2.new_b ELSE s.ba END,
           e.day,
           CASE WHEN e.day = s.sday THEN s.sp_purchase ELSE 0 END
               + CASE WHEN d3.accepted AND e.ttype = 'PURCHASE' THEN e.amt ELSE 0 END,
           CASE WHEN e.day = s.sday THEN s.sp_advance ELSE 0 END
               + CASE WHEN d3.accepted AND e.ttype = 'CASH_ADVANCE' THEN e.amt ELSE 0 END,
           CASE WHEN e.day = s.sday THEN s.sp_withdrawal ELSE 0 END
               + CASE WHEN d3.accepted AND e.ttype = 'CASH_WITHDRAWAL' THEN e.amt ELSE 0 END
    FROM steps s
    JOIN ev e ON e.card_id = s.card_id AND e.rn = s.rn + 1,
    LATERAL (SELECT e.seed + CASE WHEN e.day IS DISTINCT FROM s.sday THEN 0
                                  WHEN e.ttype = 'PURCHASE' THEN s.sp_purchase
                                  WHEN e.ttype = 'CASH_ADVANCE' THEN s.sp_advance
                                  WHEN e.ttype = 'CASH_WITHDRAWAL' THEN s.sp_withdrawal ELSE 0 END AS spent) d0,
    LATERAL (SELECT CASE WHEN e.rstatus <> 'AUTHORIZED' THEN NULL
                         WHEN e.card_status <> 'ACTIVE' THEN 'CARD_NOT_ACTIVE'
                         WHEN NOT e.spend THEN NULL
                         WHEN e.amt > e.single_l THEN 'EXCEEDS_SINGLE_TRANSACTION_LIMIT'
                         WHEN d0.spent + e.amt > e.daily_l THEN 'EXCEEDS_DAILY_LIMIT'
                         WHEN e.is_online AND e.amt > e.online_l THEN 'EXCEEDS_ONLINE_LIMIT'
                         WHEN e.amt > s.av THEN 'INSUFFICIENT_FUNDS' END AS reason) d1,
    LATERAL (SELECT CASE WHEN d1.reason IS NOT NULL THEN 'DECLINED' ELSE e.rstatus END AS eff,
                    CASE WHEN d1.reason IS NULL AND e.rstatus IN ('AUTHORIZED', 'POSTED') THEN s.av - e.amt
                         ELSE s.av END AS new_a,
                    CASE WHEN d1.reason IS NULL AND e.rstatus = 'AUTHORIZED' THEN s.pe + e.amt ELSE s.pe END AS new_p,
                    CASE WHEN d1.reason IS NULL AND e.rstatus = 'POSTED' THEN s.ba + e.amt ELSE s.ba END AS new_b) d2,
    LATERAL (SELECT
        CASE WHEN NOT e.valid OR NOT e.card_found OR NOT e.has_account THEN 51000
             WHEN e.rule_broken THEN NULL
             WHEN e.amt <= 0 AND e.ttype NOT IN ('REFUND', 'REVERSAL') THEN 51000
             WHEN d2.eff <> 'DECLINED' AND e.spend AND e.card_status <> 'ACTIVE' THEN 51001
             WHEN d2.eff <> 'DECLINED' AND e.spend AND e.amt > e.guard_l THEN 51002 END AS code,
        NOT e.valid OR NOT e.card_found OR NOT e.has_account OR e.rule_broken
             OR (e.amt <= 0 AND e.ttype NOT IN ('REFUND', 'REVERSAL'))
             OR coalesce(d2.eff <> 'DECLINED' AND e.spend AND e.card_status <> 'ACTIVE', false)
             OR coalesce(d2.eff <> 'DECLINED' AND e.spend AND e.amt > e.guard_l, false)
             OR coalesce(d2.eff IN ('AUTHORIZED', 'POSTED')
                         AND (e.credit_limit < 0 OR d2.new_a > e.credit_limit OR d2.new_p < 0), false) AS rejected) d3a,
    LATERAL (SELECT d3a.code,
                    CASE WHEN d3a.rejected THEN 'REJECTED' ELSE d2.eff END AS outcome,
                    CASE WHEN d3a.rejected THEN NULL ELSE d1.reason END AS reason_out,
                    NOT d3a.rejected AND d2.eff IN ('AUTHORIZED', 'POSTED') AS accepted) d3
),
decided AS (
    SELECT s.request_id, s.card_id, s.outcome, s.decline_reason, s.error_code, s.av, s.pe, s.ba,
           e.card_found AND e.has_account AS has_account, e.amt, e.ttype, e.requested_at, e.merchant_name,
           e.merchant_id, e.merchant_category_code, e.authorization_code, e.is_online, e.installments
    FROM steps s JOIN ev e ON e.request_id = s.request_id
    WHERE s.rn > 0
), first_acct AS (SELECT DISTINCT ON (card_id) card_id, account_id FROM card_accounts ORDER BY card_id, account_id),
accepted AS (
    SELECT f.account_id, sum(d.amt) AS total,
           sum(CASE WHEN d.outcome = 'AUTHORIZED' THEN d.amt END) AS held,
           sum(CASE WHEN d.outcome = 'POSTED' THEN d.amt END) AS posted
    FROM decided d JOIN first_acct f ON f.card_id = d.card_id
    WHERE d.outcome IN ('AUTHORIZED', 'POSTED')
    GROUP BY f.account_id
)
SELECT a.account_id, a.card_id,
       CAST(a.available_balance - coalesce(x.total, 0) AS DECIMAL(15,2)) AS available_balance,
       CAST(a.pending_amount + coalesce(x.held, 0) AS DECIMAL(15,2)) AS pending_amount,
       CAST(a.balance + coalesce(x.posted, 0) AS DECIMAL(15,2)) AS balance
FROM card_accounts a LEFT JOIN accepted x ON x.account_id = a.account_id
