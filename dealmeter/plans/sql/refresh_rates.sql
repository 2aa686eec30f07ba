WITH reads AS (
    SELECT received_at, message_id, place,
        record ->> '$.Id' AS rate_id,
        record ->> '$.SBQQ__OrderItemConsumptionSchedule__c' AS schedule_id,
        record ->> '$.Name' AS rate_name,
        nullif(CAST(json_extract(record, '$.SBQQ__LowerBound__c') AS VARCHAR), 'null') AS bound,
        nullif(CAST(json_extract(record, '$.SBQQ__Price__c') AS VARCHAR), 'null') AS price
    FROM {{response_records}}
    WHERE kind = 'rate'
), latest AS (
    SELECT rate_id, schedule_id, rate_name, TRY_CAST(bound AS BIGINT) AS lower_bound,
        TRY_CAST(price AS DECIMAL(18, 6)) AS unit_price
    FROM reads
    WHERE rate_id <> '' AND schedule_id <> ''
        AND (bound IS NULL OR lower_bound = TRY_CAST(bound AS DOUBLE))
        AND (price IS NULL OR unit_price IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY rate_id ORDER BY received_at DESC, message_id DESC, place DESC
    ) = 1
)
SELECT n.*, CASE WHEN o.rate_id IS NULL THEN 'inserted'
    WHEN (n.schedule_id, n.rate_name, n.lower_bound, n.unit_price) IS DISTINCT FROM
        (o.schedule_id, o.rate_name, o.lower_bound, o.unit_price) THEN 'updated'
    ELSE 'kept' END AS action
FROM latest n LEFT JOIN consumption_rate o ON o.rate_id = n.rate_id
UNION ALL
SELECT *, 'kept' FROM consumption_rate ANTI JOIN latest USING (rate_id)
