WITH s AS (
  SELECT *, CASE WHEN value IS NOT NULL AND value <> -1 THEN value END AS v FROM samples
  WHERE ts_ns >= 1740355200000000000 AND ts_ns < 1740960000000000000 AND session IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id) = 1),
t AS (SELECT s.*, ss.tags['firm'] AS firm FROM s LEFT JOIN sessions ss USING (session)),
g AS (SELECT 1 AS level, firm, NULL AS session, stat, direction, v FROM t UNION ALL SELECT 2, firm, session, stat, direction, v FROM t),
measures AS (SELECT unnest([
  {'stat': 'latency_ns', 'direction': 'request', 'aspect': 'pctl'}, {'stat': 'latency_ns', 'direction': 'response', 'aspect': 'pctl'},
  {'stat': 'jitter_ns', 'direction': 'response', 'aspect': 'max'}, {'stat': 'msg_count', 'direction': 'request', 'aspect': 'total'}]) AS m),
r AS (SELECT *, row_number() OVER w AS rk, count(*) OVER (PARTITION BY level, firm, session, stat, direction) AS n
  FROM g WHERE v IS NOT NULL WINDOW w AS (PARTITION BY level, firm, session, stat, direction ORDER BY v)),
f AS (SELECT level, firm, session, stat, direction, max(v) AS highest, sum(v) AS total,
  max(v) FILTER (WHERE rk = (999 * n + 999) // 1000) AS ranked FROM r GROUP BY ALL)
SELECT k.level, k.firm, k.session,
  concat_ws(' ', CASE m.direction WHEN 'request' THEN '->' ELSE '<-' END, m.stat, CASE m.aspect WHEN 'pctl' THEN '99.9' END, m.aspect,
    '(' || coalesce(d.custom_unit, d.unit) || ')') AS measure,
  CASE m.aspect WHEN 'pctl' THEN f.ranked WHEN 'max' THEN f.highest ELSE f.total END::DOUBLE
    / CASE WHEN coalesce(d.factor, 0) = 0 THEN 1 ELSE d.factor END AS value
FROM (SELECT DISTINCT level, firm, session FROM g) k CROSS JOIN measures LEFT JOIN stat_defs d ON d.stat = m.stat
LEFT JOIN f ON f.level = k.level AND f.firm IS NOT DISTINCT FROM k.firm AND f.session IS NOT DISTINCT FROM k.session
  AND f.stat = m.stat AND f.direction = m.direction
