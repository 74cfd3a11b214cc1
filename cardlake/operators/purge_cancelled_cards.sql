-- Cancelled cards deleted with their dependent rows unless transactions refer to the card or its accounts.
WITH cand AS (SELECT DISTINCT card_id FROM cards WHERE status = 'CANCELLED'),
blocked AS (
    SELECT card_id FROM cand WHERE card_id IN (SELECT card_id FROM card_transactions)
    UNION
    SELECT a.card_id FROM card_accounts a JOIN cand USING (card_id)
    WHERE a.account_id IN (SELECT account_id FROM card_transactions)
)
SELECT c.card_id,
       CASE WHEN b.card_id IS NULL THEN 'DELETED' ELSE 'BLOCKED' END AS outcome,
       CAST(CASE WHEN b.card_id IS NULL THEN (SELECT count(*) FROM card_accounts x WHERE x.card_id = c.card_id) ELSE 0 END AS BIGINT) AS accounts_removed,
       CAST(CASE WHEN b.card_id IS NULL THEN (SELECT count(*) FROM card_limits x WHERE x.card_id = c.card_id) ELSE 0 END AS BIGINT) AS limits_removed,
       CAST(CASE WHEN b.card_id IS NULL THEN (SELECT count(*) FROM card_designs x WHERE x.card_id = c.card_id) ELSE 0 END AS BIGINT) AS designs_removed
FROM cand c LEFT JOIN blocked b USING (card_id)
