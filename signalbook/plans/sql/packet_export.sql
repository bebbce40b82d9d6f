-- needs: _packets
SELECT packet_id, ts_ns, device, direction, src_ip, dst_ip, src_port, dst_port, bytes, application FROM p
WHERE mp = 'quote-feed-x' AND ts_ns >= 1739145600000000000 AND ts_ns < 1739232000000000000
