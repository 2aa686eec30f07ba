-- Each deal's exact number of rows in the two feeds.
SELECT 'changes' AS feed, opportunity_id, count(*) AS n_rows
FROM opportunity_change
GROUP BY opportunity_id
UNION ALL
SELECT 'webhooks', opportunity_id, count(*)
FROM api_message JOIN {{decode_webhooks}} USING (message_id)
WHERE opportunity_id IS NOT NULL
GROUP BY opportunity_id
