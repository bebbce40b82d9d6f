-- shared prefix: samples in [2025-02-03, 2025-03-03) once per id; v is the present value or null
WITH s AS (
  SELECT *, CASE WHEN value IS NOT NULL AND value <> -1 THEN value END AS v
  FROM samples
  WHERE ts_ns >= 1738540800000000000 AND ts_ns < 1740960000000000000
  QUALIFY row_number() OVER (PARTITION BY id) = 1
)
