-- uses: usable_messages
WITH winners AS (
  SELECT unit_id, sensor, ts, arg_max(value, (received_at, message_id)) AS sent
  FROM usable_messages
  GROUP BY ALL)
SELECT unit_id, sensor, ts,
       coalesce(sent, CASE WHEN isfinite(r.value) OR isinf(r.value) THEN r.value END) AS value,
       CASE WHEN r.value IS NULL THEN 'inserted' WHEN sent <> r.value THEN 'updated'
            ELSE 'kept' END AS outcome
FROM readings r FULL JOIN winners USING (unit_id, sensor, ts)
