WITH unmapped AS (
    SELECT product_name, count(DISTINCT opportunity_id) AS n_deals,
        count(DISTINCT account_id) AS n_accounts
    FROM {{priced_rates}} ANTI JOIN component_map USING (product_name)
    GROUP BY product_name
), pairs AS (
    SELECT u.*, m.product_name AS nearest_name, m.component_id,
        regexp_extract_all(lower(u.product_name), '(?s).') AS one,
        regexp_extract_all(lower(m.product_name), '(?s).') AS other
    FROM unmapped u LEFT JOIN component_map m ON true
), spelt AS (
    -- DuckDB counts edits in bytes, so each character of a pair is given a one-byte code.
    SELECT *, array_to_string(list_distinct(one || other), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS codes
    FROM pairs
)
SELECT product_name, n_deals, n_accounts, nearest_name,
    levenshtein(
        translate(lower(product_name), alphabet, codes),
        translate(lower(nearest_name), alphabet, codes)
    ) AS distance,
    component_id
FROM spelt
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY distance, nearest_name) = 1
