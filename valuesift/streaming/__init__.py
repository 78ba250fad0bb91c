"""Streaming jobs that read the input folders and incrementally update a store.

Data can arrive months late, so the jobs use no watermarks and never drop late rows. Per-company
and per-day state is kept in Spark's state store. Full-history state, such as every filing seen so
far, is kept in date-partitioned tables, from which each micro-batch reads only the dates it
affects.

By default, a job processes the available files, stops, and returns its result table. Rerunning it
with the same ``output`` resumes from the checkpoint. Use ``TriggerConfig`` to keep it running.
"""
