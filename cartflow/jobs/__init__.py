"""Batch jobs that read and write files and warehouse tables. Every job is safe to rerun."""
