-- needs: _samples
SELECT device, mp, stat, to_timestamp(1738540800 + ((ts_ns - 1738540800000000000) // 3600000000000) * 3600) AS bucket_start,
       1000 * count(DISTINCT ts_ns // 1000000000) AS violation_ms
FROM s JOIN stat_defs f USING (stat) WHERE f.threshold IS NOT NULL AND v > f.threshold GROUP BY ALL
