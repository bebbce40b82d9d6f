-- shared prefix: messages once per (packet_id, message_index); c: each request with its first response
WITH m AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY packet_id, message_index) = 1),
rq AS (SELECT * FROM m WHERE direction = 'request'),
rs AS (SELECT * FROM m WHERE direction = 'response' AND correlation_id IS NOT NULL),
cand AS (
  SELECT rq.packet_id, rq.message_index, rs.packet_id AS rp, rs.message_index AS rmi, rs.ts_ns - rq.ts_ns AS lat,
         row_number() OVER (PARTITION BY rq.packet_id, rq.message_index ORDER BY rs.ts_ns, rs.packet_id, rs.message_index) AS k
  FROM rq JOIN rs ON rq.device = rs.device AND rq.mp = rs.mp AND rq.correlation_id = rs.correlation_id AND rs.ts_ns >= rq.ts_ns),
c AS (
  SELECT rq.*, CASE WHEN cand.lat <= 1000000000 THEN cand.rp END AS resp_packet_id,
         CASE WHEN cand.lat <= 1000000000 THEN cand.rmi END AS resp_message_index,
         CASE WHEN cand.lat <= 1000000000 THEN cand.lat END AS latency_ns
  FROM rq LEFT JOIN cand ON rq.packet_id = cand.packet_id AND rq.message_index = cand.message_index AND cand.k = 1)
