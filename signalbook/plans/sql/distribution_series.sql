-- needs: _samples
, d AS (SELECT s.*, (ts_ns - 1738540800000000000) // 3600000000000 AS i FROM s
        WHERE v IS NOT NULL AND stat IN (SELECT stat FROM stat_defs WHERE reducer = 'distribution')),
r AS (SELECT *, row_number() OVER (PARTITION BY device, mp, stat, i ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY device, mp, stat, i) AS cnt FROM d)
SELECT device, mp, stat, to_timestamp(1738540800 + i * 3600) AS bucket_start,
  count(*) AS n, min(v) AS min, avg(v) AS mean, max(v) AS max,
  max(v) FILTER (WHERE rk = (50 * cnt + 99) // 100) AS p50,
  max(v) FILTER (WHERE rk = (90 * cnt + 99) // 100) AS p90,
  max(v) FILTER (WHERE rk = (99 * cnt + 99) // 100) AS p99
FROM r GROUP BY device, mp, stat, i
