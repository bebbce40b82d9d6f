-- needs: _messages
SELECT m.packet_id, m.message_index, m.ts_ns, m.device, m.session, m.direction, m.msg_type, m.seq, m.correlation_id,
       m.fields['sym'] AS sym, c.latency_ns
FROM m LEFT JOIN c USING (packet_id, message_index)
WHERE m.mp = 'ord-gw-a' AND m.protocol = 'ordx' AND m.ts_ns >= 1738540800000000000 AND m.ts_ns < 1740960000000000000
