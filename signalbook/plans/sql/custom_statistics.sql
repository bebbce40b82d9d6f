-- needs: _samples
SELECT device, mp, to_timestamp(1738540800 + ((ts_ns - 1738540800000000000) // 3600000000000) * 3600) AS bucket_start,
  count(v) FILTER (WHERE stat = 'latency_ns' AND v > 1000000) AS slow_orders,
  sum(v) FILTER (WHERE stat = 'reject_count') AS reject_total,
  min(v) FILTER (WHERE stat = 'book_delay_us') AS book_delay_min,
  avg(v) FILTER (WHERE stat = 'book_delay_us') AS book_delay_mean,
  max(v) FILTER (WHERE stat = 'book_delay_us') AS book_delay_max,
  sum(v) FILTER (WHERE stat = 'fill_ratio') / nullif(sum(v) FILTER (WHERE stat = 'msg_count'), 0) AS fill_per_msg
FROM s GROUP BY ALL
