-- needs: _samples
SELECT device, mp, stat,
       to_timestamp(1738540800 + ((ts_ns - 1738540800000000000) // 8100000000000) * 8100) AS bucket_start,
       sum(v) AS total, count(v) AS n
FROM s GROUP BY ALL
