-- needs: _packets
, s AS (SELECT device, mp, ts_ns // 1000000000 AS sl, sum(bytes) AS b FROM pr GROUP BY ALL),
ms AS (SELECT device, mp, ts_ns // 1000000 AS sl, sum(bytes) AS b FROM pr GROUP BY ALL),
ps AS (SELECT device, mp, max(b) AS pb, min(sl) FILTER (WHERE b = mb) AS at_s FROM (SELECT *, max(b) OVER (PARTITION BY device, mp) AS mb FROM s) GROUP BY ALL),
pm AS (SELECT device, mp, max(b) AS mb FROM ms GROUP BY ALL)
SELECT device, mp, 8 * pb AS peak_1s_bps, to_timestamp(at_s) AS peak_1s_at, 8000 * mb AS burst_1ms_bps
FROM ps JOIN pm USING (device, mp)
