WITH layout AS (
    SELECT 'billing_ledger' AS table_name, * FROM (DESCRIBE billing_ledger)
    UNION ALL SELECT 'core_customer', * FROM (DESCRIBE core_customer)
    UNION ALL SELECT 'core_contract', * FROM (DESCRIBE core_contract)
), records AS (
    SELECT 'billing_ledger' AS table_name, to_json(t) AS record FROM billing_ledger t
    UNION ALL SELECT 'core_customer', to_json(t) FROM core_customer t
    UNION ALL SELECT 'core_contract', to_json(t) FROM core_contract t
)
SELECT table_name, upper(l.column_name) AS column_name, count(record) AS n_rows,
    count(record) - count(record ->> l.column_name) AS n_null,
    count(DISTINCT record ->> l.column_name) AS n_distinct,
    CASE WHEN column_type = 'VARCHAR'
        THEN CAST(coalesce(sum(length(record ->> l.column_name)), 0) AS BIGINT) END AS n_chars
FROM layout l LEFT JOIN records USING (table_name)
GROUP BY table_name, l.column_name, column_type
