WITH announced AS (
    SELECT opportunity_id, count(*) AS n_events, min(changed_at) FILTER (ok) AS recorded_at
    FROM {{publish_won_events}} JOIN {{won_transitions}} USING (opportunity_id, change_seq)
    GROUP BY opportunity_id
), deals AS (
    SELECT a.*, coalesce(outcome, 'event_failed') AS status, account_id, ab_subscription
    FROM announced a
    LEFT JOIN {{deal_outcomes}} d ON d.opportunity_id = a.opportunity_id AND recorded_at IS NOT NULL
), pending AS (
    SELECT ab_reference, ab_subscription, recorded_at
    FROM billing_ledger
    WHERE lower(ab_contract_assoc_complete) = 'false'
    UNION ALL
    SELECT account_id, ab_subscription, recorded_at FROM deals WHERE status = 'success'
), winners AS (
    SELECT ab_reference, ab_subscription AS written
    FROM pending
    QUALIFY row_number() OVER (
        PARTITION BY ab_reference ORDER BY recorded_at DESC, ab_subscription DESC
    ) = 1
), patched AS (
    SELECT ab_reference, written, count(*) AS n
    FROM winners JOIN {{numbered_contracts}} ON customer_number = ab_reference AND is_usage
    GROUP BY ALL
)
SELECT opportunity_id, n_events, status, ab_subscription,
    status = 'success' AND n IS NOT NULL AS completed,
    if(written = ab_subscription, n, 0) AS n_contracts
FROM deals LEFT JOIN patched ON ab_reference = account_id
