-- needs: _messages
SELECT packet_id, message_index, device, mp, correlation_id, resp_packet_id, resp_message_index, latency_ns FROM c
