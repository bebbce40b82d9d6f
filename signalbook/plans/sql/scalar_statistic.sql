-- needs: _samples
SELECT device, mp, stat,
  CASE f.reducer WHEN 'sum' THEN sum(v) WHEN 'max' THEN max(v) ELSE avg(v) END / coalesce(nullif(f.factor, 0), 1) AS value,
  coalesce(f.custom_unit, f.unit) AS unit,
  TIMESTAMP '2025-02-03 00:00:00' AS period_start, TIMESTAMP '2025-03-03 00:00:00' AS period_end
FROM s LEFT JOIN stat_defs f USING (stat) GROUP BY device, mp, stat, f.reducer, f.factor, f.custom_unit, f.unit
