"""Read input tables and persist results and intermediate tables to shared storage."""
