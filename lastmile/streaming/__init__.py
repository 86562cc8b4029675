"""Structured Streaming jobs that keep the mart, its families and the current shipment table up to date.

Landings arrive as files in a folder. Each micro-batch is handled in foreachBatch: its first-phase
distinct-count rows join the state as one numbered batch (a replayed batch counts once), then only the
reporting days that the batch touched are recomputed from the state and stored as the newest version of those
days. Progress lives in the stream checkpoint; restarting from it replays at most the last unfinished batch.
"""
