-- needs: _samples
SELECT device, mp, stat, 1000 * count(DISTINCT ts_ns // 1000000000) AS total_ms,
       100.0 * 1000 * count(DISTINCT ts_ns // 1000000000) / 2419200000.0 AS share_pct,
       max(ts_ns) AS last_ts_ns, arg_max(v, (ts_ns, id)) AS last_value
FROM s JOIN stat_defs f USING (stat) WHERE f.threshold IS NOT NULL AND v > f.threshold GROUP BY ALL
