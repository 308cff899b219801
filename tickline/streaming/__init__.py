"""Incremental and streaming versions of the staging and run-state jobs."""
