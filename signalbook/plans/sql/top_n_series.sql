-- needs: _packets
, k AS (SELECT device, mp, src_ip, sum(bytes) AS bytes FROM pr GROUP BY ALL),
t AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY device, mp ORDER BY bytes DESC, src_ip) <= 10)
SELECT device, mp, src_ip, to_timestamp(1738540800 + ((ts_ns - 1738540800000000000) // 3600000000000) * 3600) AS bucket_start,
       8.0 * sum(bytes) / 3600 AS bps, count(*) / 3600.0 AS pps
FROM pr SEMI JOIN t USING (device, mp, src_ip) GROUP BY ALL
