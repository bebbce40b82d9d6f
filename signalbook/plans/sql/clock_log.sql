SELECT device, clock, clock_type, sample_type, ts_ns, offset_ns, duration_ns, available FROM clock_samples
WHERE device = 'probe-n01' AND ts_ns >= 1739145600000000000 AND ts_ns < 1739318400000000000
