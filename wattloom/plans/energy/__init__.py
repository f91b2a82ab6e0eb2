"""Energy consumption and cost, derived from the deltas of cumulative counters."""
