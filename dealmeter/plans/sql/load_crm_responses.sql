WITH lists AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.records[*]') AS records
    FROM crm_response
), reads AS (
    SELECT entity, response_id, received_at, place, record ->> '$.Id' AS record_id,
        CASE entity
            WHEN 'opportunity' THEN record ->> '$.AccountId'
            WHEN 'opportunity_line' THEN record ->> '$.OpportunityId'
            WHEN 'sales_order' THEN record ->> '$.SBQQ__Quote__c'
            WHEN 'order_item' THEN record ->> '$.OrderId'
            WHEN 'consumption_schedule' THEN record ->> '$.SBQQ__OrderItem__c'
            WHEN 'consumption_rate' THEN record ->> '$.SBQQ__OrderItemConsumptionSchedule__c'
        END AS parent_id,
        if(entity IN ('opportunity_line', 'order_item'), record ->> '$.Product2Id', NULL)
            AS product_id,
        if(entity = 'sales_order', try_strptime(regexp_extract(
            record ->> '$.CreatedDate', '^[0-9-]{10}T[0-9:]{8}\.\d{3}[+-]\d{4}$'
        ), '%Y-%m-%dT%H:%M:%S.%g%z'), NULL) AS created_at,
        if(entity = 'consumption_rate', record, NULL) AS rate,
        nullif(CAST(json_extract(rate, '$.SBQQ__LowerBound__c') AS VARCHAR), 'null') AS bound,
        nullif(CAST(json_extract(rate, '$.SBQQ__Price__c') AS VARCHAR), 'null') AS price
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM lists)
), latest AS (
    SELECT entity, record_id, response_id, parent_id, product_id, created_at,
        TRY_CAST(bound AS BIGINT) AS lower_bound, TRY_CAST(price AS DECIMAL(18, 6)) AS unit_price
    FROM reads
    WHERE record_id <> '' AND CASE entity
        WHEN 'order_item' THEN parent_id IS NOT NULL
        WHEN 'sales_order' THEN created_at IS NOT NULL
        WHEN 'consumption_rate' THEN parent_id <> ''
            AND (bound IS NULL OR lower_bound = TRY_CAST(bound AS DOUBLE))
            AND (price IS NULL OR unit_price IS NOT NULL)
        ELSE entity IN (
            'opportunity', 'opportunity_line', 'crm_account', 'crm_product', 'consumption_schedule'
        ) END
    QUALIFY row_number() OVER (
        PARTITION BY entity, record_id ORDER BY received_at DESC, response_id DESC, place DESC
    ) = 1
)
SELECT p.*, if(p.entity IN ('opportunity', 'order_item'), count(c.record_id), NULL) AS n_children
FROM latest p LEFT JOIN latest c ON c.parent_id = p.record_id AND c.entity = CASE p.entity
    WHEN 'opportunity' THEN 'opportunity_line' WHEN 'order_item' THEN 'consumption_schedule' END
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
