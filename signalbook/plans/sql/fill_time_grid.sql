-- needs: _samples
, series AS (SELECT DISTINCT device, mp, stat FROM s WHERE v IS NOT NULL),
grid AS (SELECT device, mp, stat, i::INTEGER AS bucket_index FROM series, range(672) r(i)),
tot AS (SELECT device, mp, stat, (ts_ns - 1738540800000000000) // 3600000000000 AS bucket_index, sum(v) AS total
        FROM s WHERE v IS NOT NULL GROUP BY ALL)
SELECT g.device, g.mp, g.stat, g.bucket_index, to_timestamp(1738540800 + g.bucket_index * 3600) AS bucket_start, t.total
FROM grid g LEFT JOIN tot t USING (device, mp, stat, bucket_index)
