WITH np AS (SELECT device, count(*) AS n_points FROM points GROUP BY ALL),
ns AS (SELECT device, count(DISTINCT id) AS n FROM samples GROUP BY ALL),
nk AS (SELECT device, count(DISTINCT packet_id) AS n FROM packets GROUP BY ALL)
SELECT np.device, n_points, coalesce(ns.n, 0) AS n_samples, coalesce(nk.n, 0) AS n_packets
FROM np LEFT JOIN ns USING (device) LEFT JOIN nk USING (device)
