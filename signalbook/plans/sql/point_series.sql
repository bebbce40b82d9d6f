-- needs: _samples
, d AS (SELECT s.*, CAST(((ts_ns - 1738540800000000000)::HUGEINT * 100) // 2419200000000000 AS INTEGER) AS k FROM s
        WHERE v IS NOT NULL AND stat = 'latency_ns'),
r AS (SELECT *, row_number() OVER (PARTITION BY device, mp, k ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY device, mp, k) AS cnt FROM d)
SELECT device, mp, k, 1738540800000000000 + (k::HUGEINT * 2419200000000000) // 100 AS point_start_ns,
  count(*) AS n, min(v) AS min, avg(v) AS mean, max(v) AS max,
  max(v) FILTER (WHERE rk = (50 * cnt + 99) // 100) AS p50,
  max(v) FILTER (WHERE rk = (99 * cnt + 99) // 100) AS p99
FROM r GROUP BY device, mp, k
