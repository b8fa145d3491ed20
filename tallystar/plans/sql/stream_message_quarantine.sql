-- with: parsed_messages
SELECT topic, msg_partition, msg_offset, reason FROM parsed WHERE reason IS NOT NULL
