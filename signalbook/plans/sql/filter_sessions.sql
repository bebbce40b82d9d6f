SELECT id, ts, ts_ns, device, mp, session, direction, stat, value FROM samples
WHERE session IS NOT NULL AND contains(session, '-OE-') AND device = 'probe-n01'
QUALIFY row_number() OVER (PARTITION BY id) = 1
