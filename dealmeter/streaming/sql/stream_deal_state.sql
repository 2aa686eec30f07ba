SELECT opportunity_id, change_seq, stage_name, opp_type, changed_at,
    coalesce(lower(stage_name) = 'closed won' AND lower(opp_type) = 'new logo', false) AS is_won
FROM opportunity_change
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY change_seq DESC) = 1
