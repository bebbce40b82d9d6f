-- needs: _clocks
SELECT device, clock, greatest(abs(max(offset_ns)), abs(min(offset_ns))) AS max_deviation_ns FROM c GROUP BY ALL
