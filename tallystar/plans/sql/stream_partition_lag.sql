WITH m AS (
    SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
                   THEN json_extract_string(payload, '$.tx_ts') END AS ts_text
    FROM payment_messages
), t AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}')
                        THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%f')
                   WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                        THEN try_strptime(substr(ts_text, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS ts
    FROM m
)
SELECT topic, msg_partition, CAST(count(*) AS BIGINT) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(max(msg_offset) - min(msg_offset) + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(count(*) FILTER (WHERE epoch_us(broker_ts) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_messages,
       CAST(max(floor((epoch_us(broker_ts) - epoch_us(ts)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM t GROUP BY topic, msg_partition
