WITH pts AS (SELECT DISTINCT ON (device, mp) * FROM points),
cl AS (SELECT device, parent AS mp, list_sort(list(mp)) AS classes FROM pts WHERE parent IS NOT NULL GROUP BY ALL)
SELECT device, mp, kind, display_name, coalesce(classes, []) AS classes FROM pts LEFT JOIN cl USING (device, mp)
WHERE kind IN ('channel', 'interface')
