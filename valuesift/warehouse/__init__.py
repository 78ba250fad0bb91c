"""Incremental loads for warehouse tables. Each load is idempotent and commits atomically."""
