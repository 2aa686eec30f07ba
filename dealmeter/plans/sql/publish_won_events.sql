SELECT opportunity_id, change_seq, request_key, body,
    CAST('0x' || left(md5(request_key), 15) AS BIGINT) % 20 <> 0 AS ok
FROM {{stream_won_events}}
