-- needs: _packets
, keyed AS (SELECT packet_id, bytes, [src_ip, dst_ip, src_port::text, dst_port::text, ip_proto] AS flow, unnest([
    {'d': 'conversations', 'k': [src_ip, dst_ip]},
    {'d': 'conversations-bidirectional', 'k': [least(src_ip, dst_ip), greatest(src_ip, dst_ip)]},
    {'d': 'talkers', 'k': [src_ip]}, {'d': 'listeners', 'k': [dst_ip]},
    {'d': 'eth-talkers', 'k': [src_mac]}, {'d': 'eth-listeners', 'k': [dst_mac]},
    {'d': 'clients', 'k': [CASE WHEN direction = 'request' THEN src_ip ELSE dst_ip END]},
    {'d': 'servers', 'k': [CASE WHEN direction = 'request' THEN dst_ip ELSE src_ip END]},
    {'d': 'client-server-direction', 'k': [direction]},
    {'d': 'ports', 'k': [src_port::text, dst_port::text]},
    {'d': 'vports', 'k': [vport::text]}, {'d': 'vlans', 'k': [vlan::text]}, {'d': 'applications', 'k': [application]},
    {'d': 'time-seconds', 'k': [date_trunc('second', ts)::text]},
    {'d': 'time-minutes', 'k': [date_trunc('minute', ts)::text]},
    {'d': 'time-hours', 'k': [date_trunc('hour', ts)::text]}]) AS x FROM pr),
pairs AS (SELECT a.x.d AS dim_a, b.x.d AS dim_b, a.x.k AS ka, b.x.k AS kb, a.bytes, a.flow
  FROM keyed a JOIN keyed b ON a.packet_id = b.packet_id AND a.x.d <= b.x.d),
grouped AS (SELECT dim_a, dim_b, sum(bytes) AS bytes, count(*) AS packets, count(DISTINCT flow) AS flows
  FROM pairs GROUP BY dim_a, dim_b, ka, kb)
SELECT dim_a, dim_b, count(*) AS groups, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
  (SELECT count(DISTINCT flow) FROM keyed) AS flows, sum(flows)::BIGINT AS group_flows, max(bytes)::BIGINT AS largest_bytes
FROM grouped GROUP BY dim_a, dim_b
