-- Each message once, with its payload as JSON if it is any.
SELECT message_id, kind, received_at, CASE WHEN json_valid(payload) THEN payload END AS document
FROM (SELECT DISTINCT * FROM api_message)
