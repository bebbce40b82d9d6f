-- needs: _packets
SELECT packet_id, ts_ns, device, mp, bytes AS orig_len, from_hex(substr(hex(payload), 1, 128)) AS captured FROM p
WHERE mp IN ('ord-gw-a', 'drop-copy') AND ts_ns >= 1739145600000000000 AND ts_ns < 1739232000000000000
