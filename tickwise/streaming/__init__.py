"""Structured Streaming jobs: landing quote replies, cleaning bars, indicators bar by bar, run statistics.

Every stream reads files with a declared schema and writes through
``foreachBatch`` into per-batch folders that a replayed batch overwrites, so
each sink is exactly-once across failures and restarts from the checkpoint.
"""
