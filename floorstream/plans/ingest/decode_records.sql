-- uses: payloads
SELECT record_id AS message_id, record_key, payload_bytes, length(text) AS characters
FROM payloads WHERE source = 'live'
