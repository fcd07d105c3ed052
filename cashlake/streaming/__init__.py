"""Structured Streaming jobs: listing watchers, incremental fact loading, daily flows.

Every job writes through ``foreachBatch`` into a folder keyed by the micro-batch id and
keeps its progress in a checkpoint, so a restarted query replays an unfinished batch into
the same folder (overwriting it) and never loses or repeats input.
"""
