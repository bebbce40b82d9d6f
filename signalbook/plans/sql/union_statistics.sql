-- needs: _samples
, sc AS (
SELECT device, mp, stat,
  CASE f.reducer WHEN 'sum' THEN sum(v) WHEN 'max' THEN max(v) ELSE avg(v) END / coalesce(nullif(f.factor, 0), 1) AS value
FROM s LEFT JOIN stat_defs f USING (stat) GROUP BY device, mp, stat, f.reducer, f.factor)
SELECT device, mp,
  max(value) FILTER (WHERE stat = 'latency_ns') AS latency_ns, max(value) FILTER (WHERE stat = 'jitter_ns') AS jitter_ns,
  max(value) FILTER (WHERE stat = 'bytes') AS bytes, max(value) FILTER (WHERE stat = 'packets') AS packets,
  max(value) FILTER (WHERE stat = 'msg_count') AS msg_count, max(value) FILTER (WHERE stat = 'queue_depth') AS queue_depth,
  max(value) FILTER (WHERE stat = 'cpu_pct') AS cpu_pct, max(value) FILTER (WHERE stat = 'fill_ratio') AS fill_ratio,
  max(value) FILTER (WHERE stat = 'reject_count') AS reject_count, max(value) FILTER (WHERE stat = 'gap_events') AS gap_events,
  max(value) FILTER (WHERE stat = 'book_delay_us') AS book_delay_us
FROM sc GROUP BY device, mp
