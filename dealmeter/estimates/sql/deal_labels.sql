-- Whether each deal was won or lost; null while it is open.
SELECT opportunity_id,
    CASE lower(stage_name) WHEN 'closed won' THEN 1 WHEN 'closed lost' THEN 0 END AS label
FROM opportunity
