-- needs: _messages
SELECT packet_id, message_index, ts_ns, device, mp, msg_type, fields['sym'] AS field_value FROM m
WHERE protocol = 'ordx' AND fields IS NOT NULL AND map_contains(fields, 'sym') AND regexp_matches(fields['sym'], '^[A-D]')
