WITH RECURSIVE keyed AS (
    SELECT account_id, lower(trim(email, ' ')) AS link_key FROM crm_account
    WHERE contains(link_key, '@') AND link_key <> 'noemail@example.com'
    UNION ALL
    SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS link_key FROM crm_account
    WHERE length(link_key) >= 7 AND link_key <> '5555555555'
), hubs AS (
    SELECT account_id, min(account_id) OVER (PARTITION BY link_key) AS hub FROM keyed
), links AS (
    SELECT account_id AS one, hub AS other FROM hubs UNION SELECT hub, account_id FROM hubs
), reached (account_id, start_id) AS (
    SELECT DISTINCT hub, hub FROM hubs
    UNION
    SELECT other, start_id FROM reached JOIN links ON one = account_id
), grouped AS (
    SELECT account_id, coalesce(min(start_id), account_id) AS group_id
    FROM crm_account LEFT JOIN reached USING (account_id)
    GROUP BY account_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
