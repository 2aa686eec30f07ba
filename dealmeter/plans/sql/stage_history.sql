WITH history AS (
    SELECT *, row_number() OVER deal = 1
        OR lower(stage_name) IS DISTINCT FROM lower(lag(stage_name) OVER deal) AS opens
    FROM (SELECT DISTINCT * FROM opportunity_change)
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY opportunity_id ORDER BY change_seq)
        AS period_no
    FROM history
), periods AS (
    SELECT *, count(*) OVER (PARTITION BY opportunity_id, period_no) AS n_changes
    FROM numbered
    QUALIFY opens
)
SELECT opportunity_id, period_no, stage_name,
    change_seq AS from_seq, lead(change_seq) OVER deal AS to_seq,
    changed_at AS valid_from, lead(changed_at) OVER deal AS valid_to, n_changes
FROM periods
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_seq)
