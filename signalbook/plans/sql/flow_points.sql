-- needs: _packets
SELECT src_ip, dst_ip, src_port, dst_port, ip_proto, list_sort(list(DISTINCT device || ':' || mp)) AS points,
       CAST(count(DISTINCT device || ':' || mp) AS INTEGER) AS n_points
FROM p GROUP BY ALL
