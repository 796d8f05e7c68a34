"""Structured Streaming versions of the incremental jobs.

Sources are read with declared schemas; every query keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off.  Sinks are
either append-only Parquet tables or ``foreachBatch`` merges into versioned
state tables, which are idempotent so that a replayed micro-batch changes
nothing.
"""
