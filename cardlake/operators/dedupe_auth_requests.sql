-- Per request id: copies, first arrival, and the requested time and card of that copy.
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received_at,
       arg_min(requested_at, received_at) AS requested_at, arg_min(card_id, received_at) AS card_id
FROM auth_requests GROUP BY request_id
