WITH q(request, device, mp, a, b) AS (VALUES
  (1, NULL, 'ord-gw-a', 1739145600000000000, 1739750400000000000),
  (2, 'probe-n01', 'ord-gw-a', 1739145600000000000, 1740000000000000000), (2, 'probe-n02', 'risk-link', 1739145600000000000, 1740000000000000000),
  (3, NULL, 'drop-copy', 1739145600000000000, 1740400200000000000)),
s AS (SELECT *, CASE WHEN value <> -1 THEN value END AS v FROM samples QUALIFY row_number() OVER (PARTITION BY id) = 1),
r AS (SELECT request, s.device, s.mp, s.stat, a, b, sum(v) AS total, max(v) AS high, avg(v) AS mean
  FROM s JOIN q ON s.mp = q.mp AND (q.device IS NULL OR s.device = q.device) AND s.ts_ns >= a AND s.ts_ns < b GROUP BY ALL)
SELECT request, device, mp, stat, a AS start_ns, b AS end_ns,
  CASE reducer WHEN 'sum' THEN total WHEN 'max' THEN high ELSE mean END::DOUBLE / CASE WHEN coalesce(factor, 0) = 0 THEN 1 ELSE factor END AS value,
  coalesce(custom_unit, unit) AS unit, NULL AS error
FROM r LEFT JOIN stat_defs USING (stat)
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'invalid time'
UNION ALL SELECT 5, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'invalid range'
