-- shared prefix: packets once per packet_id (all times); pr: those in [2025-02-03, 2025-03-03)
WITH p AS (SELECT * FROM packets QUALIFY row_number() OVER (PARTITION BY packet_id) = 1),
pr AS (SELECT * FROM p WHERE ts_ns >= 1738540800000000000 AND ts_ns < 1740960000000000000)
