"""Batch jobs for loading, backfilling, repairing and reporting on a lake."""
