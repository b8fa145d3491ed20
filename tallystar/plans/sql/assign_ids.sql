-- with: parsed_messages
SELECT topic, msg_partition, msg_offset, tx_id,
       CAST(row_number() OVER (ORDER BY broker_ts, msg_partition, msg_offset, topic) AS BIGINT) AS staging_id
FROM kept
