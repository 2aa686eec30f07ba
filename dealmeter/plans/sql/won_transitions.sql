WITH history AS (
    SELECT *, lag(stage_name) OVER deal AS previous_stage, row_number() OVER deal AS change_no
    FROM (SELECT DISTINCT * FROM opportunity_change)
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY change_seq)
)
SELECT opportunity_id, change_seq, changed_at, previous_stage,
    row_number() OVER (PARTITION BY opportunity_id ORDER BY change_seq) AS win_no
FROM history
WHERE change_no > 1 AND lower(stage_name) = 'closed won' AND lower(opp_type) = 'new logo'
    AND lower(previous_stage) IS DISTINCT FROM 'closed won'
