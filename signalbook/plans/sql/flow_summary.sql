-- needs: _packets
SELECT coalesce(sum(bytes), 0) AS bytes, count(*) AS packets,
       count(DISTINCT (src_ip, dst_ip, src_port, dst_port, ip_proto)) AS flows FROM pr
