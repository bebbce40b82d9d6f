-- needs: _packets
, k AS (SELECT device, mp, src_ip, sum(bytes) AS bytes, count(*) AS packets,
               count(DISTINCT (src_ip, dst_ip, src_port, dst_port, ip_proto)) AS flows FROM pr GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY device, mp ORDER BY bytes DESC, src_ip) AS rank,
             sum(bytes) OVER (PARTITION BY device, mp) AS total_bytes, sum(packets) OVER (PARTITION BY device, mp) AS total_packets
      FROM k)
SELECT device, mp, CAST(rank AS INTEGER) AS rank, src_ip, bytes, 100.0 * bytes / total_bytes AS share_pct, packets, flows,
       8.0 * bytes / 2419200 AS bps, CAST(total_bytes AS BIGINT) AS total_bytes, CAST(total_packets AS BIGINT) AS total_packets,
       0 AS error
FROM r WHERE rank <= 10
