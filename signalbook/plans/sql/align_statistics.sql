-- needs: _samples
SELECT device, mp, to_timestamp(1738540800 + ((ts_ns - 1738540800000000000) // 3600000000000) * 3600) AS bucket_start,
  avg(v) FILTER (WHERE stat = 'latency_ns') AS latency_ns_mean,
  avg(v) FILTER (WHERE stat = 'jitter_ns') AS jitter_ns_mean,
  sum(v) FILTER (WHERE stat = 'bytes') AS bytes_total,
  sum(v) FILTER (WHERE stat = 'packets') AS packets_total
FROM s WHERE v IS NOT NULL AND stat IN ('latency_ns', 'jitter_ns', 'bytes', 'packets') GROUP BY ALL
