-- needs: _packets
SELECT application, date_trunc('hour', ts) AS hour, sum(bytes) AS bytes, count(*) AS packets,
       count(DISTINCT (src_ip, dst_ip, src_port, dst_port, ip_proto)) AS flows, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM pr GROUP BY ALL
