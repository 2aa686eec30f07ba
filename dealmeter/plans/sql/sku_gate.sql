WITH matching AS (
    SELECT opportunity_id, count(*) AS n
    FROM (SELECT opportunity_id, unnest(opportunity_lines) AS line FROM opportunity) l
    JOIN crm_product p ON p.product_id = l.line.product_id
    WHERE contains(p.product_code, 'CASH')
    GROUP BY opportunity_id
)
SELECT opportunity_id, coalesce(n, 0) AS n_matching, n IS NOT NULL AS qualifies
FROM opportunity LEFT JOIN matching USING (opportunity_id)
