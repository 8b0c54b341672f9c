"""Jobs that combine operators and write their results to a warehouse. Each is safe to interrupt and rerun."""
