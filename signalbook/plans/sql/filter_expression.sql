-- needs: _packets
SELECT packet_id, ts_ns, device, mp, src_ip, dst_ip, src_port, dst_port, bytes FROM p WHERE dst_port = 9001 AND bytes > 200
