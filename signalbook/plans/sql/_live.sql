-- shared prefix: live polls in arrival order, unpacked into timed points (pt)
WITH lp AS (SELECT *, row_number() OVER () AS ord FROM live_polls),
tk AS (SELECT lp.*, list_filter(string_split_regex(trim(coalesce(vals, '')), '\s+'), lambda x: x <> '') AS toks FROM lp),
pt AS (
  SELECT feed, mp, stat, aspect, stamp_s, period_s, n_points, factor, ord, CAST(g.i - 1 AS INTEGER) AS i,
         stamp_s - (n_points - (g.i - 1)) * period_s AS start_s,
         stamp_s - (n_points - (g.i - 1)) * period_s + period_s AS end_s,
         CASE WHEN toks[g.i] = '-' THEN NULL ELSE TRY_CAST(toks[g.i] AS BIGINT) / coalesce(nullif(factor, 0), 1)::DOUBLE END AS value
  FROM tk, generate_series(1, len(toks)) g(i)
  UNION ALL
  SELECT feed, mp, stat, aspect, stamp_s, period_s, n_points, factor, ord, NULL, NULL, NULL, NULL FROM tk WHERE len(toks) = 0)
