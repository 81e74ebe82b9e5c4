SELECT message_id, topic, received_at, coalesce(octet_length(payload), 0) AS payload_bytes
FROM camera_messages
