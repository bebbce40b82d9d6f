-- needs: _clocks
, w AS (SELECT *, CASE WHEN clock_type = 'adjustment' THEN 1 ELSE duration_ns END AS wt FROM c)
SELECT device, clock, coalesce(sum(wt) FILTER (WHERE offset_ns IS NOT NULL), 0) AS total,
  coalesce(sum(wt) FILTER (WHERE abs(offset_ns) > 1000), 0) AS over_1000,
  coalesce(sum(wt) FILTER (WHERE abs(offset_ns) > 5000), 0) AS over_5000,
  coalesce(sum(wt) FILTER (WHERE abs(offset_ns) > 25000), 0) AS over_25000
FROM w GROUP BY ALL
