"""The end-to-end batch cleaning job, and the jobs that load, replay and backfill its results."""
