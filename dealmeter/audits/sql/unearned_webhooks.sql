SELECT message_id, opportunity_id, received_at,
    (SELECT min(changed_at) FROM {{won_transitions}} w WHERE w.opportunity_id = h.opportunity_id)
        AS first_won_at,
    CASE WHEN opportunity_id IN (SELECT opportunity_id FROM {{won_transitions}})
        THEN 'before_win' ELSE 'never_won' END AS finding
FROM {{decode_webhooks}} h SEMI JOIN opportunity USING (opportunity_id)
WHERE NOT EXISTS (
    SELECT 1 FROM {{won_transitions}} w
    WHERE w.opportunity_id = h.opportunity_id AND changed_at <= received_at
)
