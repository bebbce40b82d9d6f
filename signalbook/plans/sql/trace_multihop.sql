-- needs: _messages
, multi AS (SELECT correlation_id FROM m WHERE correlation_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (device, mp)) > 1),
seeds AS (SELECT DISTINCT correlation_id FROM m WHERE protocol = 'ordx' AND direction = 'request' AND correlation_id IN (SELECT correlation_id FROM multi)),
h AS (SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY ts_ns, packet_id, message_index) AS hop
      FROM m WHERE correlation_id IN (SELECT correlation_id FROM seeds))
SELECT correlation_id, CAST(hop AS INTEGER) AS hop, packet_id, message_index, device, mp, direction, ts_ns,
       ts_ns - lag(ts_ns) OVER (PARTITION BY correlation_id ORDER BY hop) AS hop_ns,
       ts_ns - first_value(ts_ns) OVER (PARTITION BY correlation_id ORDER BY hop) AS total_ns
FROM h
