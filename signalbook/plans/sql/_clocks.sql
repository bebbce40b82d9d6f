-- shared prefix: distinct clock samples in [2025-02-03, 2025-03-03)
WITH c AS (SELECT DISTINCT * FROM clock_samples WHERE ts_ns >= 1738540800000000000 AND ts_ns < 1740960000000000000)
