-- needs: _packets
, pts AS (SELECT DISTINCT ON (device, mp) * FROM points),
cb AS (SELECT device, mp, sum(bytes) AS b FROM pr GROUP BY ALL),
kb AS (SELECT device, mp || '/' || traffic_class AS mp, sum(bytes) AS b FROM pr GROUP BY ALL),
rows AS (
  SELECT pts.*, mp AS channel, NULL::VARCHAR AS class, 'channel' AS level, coalesce(cb.b, 0) AS bytes
  FROM pts LEFT JOIN cb USING (device, mp) WHERE kind = 'channel'
  UNION ALL
  SELECT pts.*, parent AS channel, mp AS class, 'class' AS level, coalesce(kb.b, 0) AS bytes
  FROM pts LEFT JOIN kb USING (device, mp) WHERE kind = 'class')
SELECT device, channel, class, level, configured_bps, effective_bps, bytes,
  CASE WHEN coalesce(configured_bps, effective_bps) <> 0 THEN 100.0 * 8 * bytes / (2419200.0 * coalesce(configured_bps, effective_bps)) END AS utilisation_pct,
  attributes['monitoring'] AS monitoring,
  coalesce(list_filter(list_transform(string_split(attributes['custom_stats'], ','), lambda x: trim(x)), lambda x: x <> ''), []) AS custom_stats
FROM rows
