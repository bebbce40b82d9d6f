-- needs: _packets
, w AS (SELECT ip, trim(list_name) AS name FROM watchlist),
f AS (SELECT least(src_ip, dst_ip) AS ip_a, greatest(src_ip, dst_ip) AS ip_b, sum(bytes) AS bytes, count(*) AS packets,
             count(DISTINCT (src_ip, dst_ip, src_port, dst_port, ip_proto)) AS flows, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns,
             list_sort(list(DISTINCT device || ':' || mp)) AS points
      FROM pr GROUP BY ALL),
l AS (SELECT f.ip_a, f.ip_b, list_sort(list(DISTINCT w.name)) AS watch_lists
      FROM f JOIN w ON w.ip = f.ip_a OR w.ip = f.ip_b GROUP BY ALL)
SELECT f.ip_a, f.ip_b, bytes, packets, flows, first_ns, last_ns, coalesce(l.watch_lists, []) AS watch_lists, points
FROM f LEFT JOIN l USING (ip_a, ip_b)
