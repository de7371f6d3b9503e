-- uses: usable_messages
SELECT unit_id, sensor, max(ts) AS latest_ts,
       arg_max(value, (ts, received_at, message_id)) AS latest_value,
       arg_max(message_id, (ts, received_at, message_id)) AS message_id,
       max(received_at) AS last_heard_at
FROM usable_messages
GROUP BY 1, 2
