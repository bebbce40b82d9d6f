-- needs: _samples
SELECT device, mp, stat, count(DISTINCT (ts_ns - 1738540800000000000) // 3600000000000) AS buckets_with_data,
       100.0 * count(DISTINCT (ts_ns - 1738540800000000000) // 3600000000000) / 672 AS availability_pct
FROM s WHERE v IS NOT NULL GROUP BY ALL
