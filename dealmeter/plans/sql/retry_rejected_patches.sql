WITH tries AS (
    SELECT contract_id, request_key, unnest([1, 2, 3]) AS attempt,
        request_key || unnest(['', '#2', '#3']) AS seed
    FROM {{contract_patches}}
), replies AS (
    SELECT *, CAST('0x' || left(md5(seed), 15) AS BIGINT) % 20 <> 0 AS accepted FROM tries
)
SELECT contract_id, request_key,
    CAST(coalesce(min(attempt) FILTER (accepted), 3) AS BIGINT) AS attempts, bool_or(accepted) AS ok
FROM replies
GROUP BY contract_id, request_key
