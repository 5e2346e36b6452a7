"""Incremental loads with Structured Streaming: silver sales, monthly totals, customer merges."""
