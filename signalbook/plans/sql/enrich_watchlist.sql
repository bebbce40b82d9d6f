-- needs: _packets
, w AS (SELECT ip, list_sort(list(DISTINCT trim(list_name))) AS lists FROM watchlist GROUP BY ip),
f AS (SELECT src_ip, dst_ip, src_port, dst_port, ip_proto, sum(bytes) AS bytes, count(*) AS packets FROM p GROUP BY ALL)
SELECT f.*, coalesce(a.lists, []) AS src_lists, coalesce(b.lists, []) AS dst_lists
FROM f LEFT JOIN w a ON a.ip = f.src_ip LEFT JOIN w b ON b.ip = f.dst_ip
WHERE a.lists IS NOT NULL OR b.lists IS NOT NULL
