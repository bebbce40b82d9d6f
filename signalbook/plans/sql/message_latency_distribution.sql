-- needs: _messages
, r AS (SELECT *, row_number() OVER (PARTITION BY device, mp, protocol, msg_type ORDER BY latency_ns) AS rk,
               count(*) OVER (PARTITION BY device, mp, protocol, msg_type) AS cnt FROM c WHERE latency_ns IS NOT NULL)
SELECT device, mp, protocol, msg_type, count(*) AS n, min(latency_ns) AS min, avg(latency_ns) AS mean, max(latency_ns) AS max,
  max(latency_ns) FILTER (WHERE rk = (50 * cnt + 99) // 100) AS p50,
  max(latency_ns) FILTER (WHERE rk = (99 * cnt + 99) // 100) AS p99
FROM r GROUP BY ALL
