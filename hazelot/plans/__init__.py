"""Batch jobs and reports. Folders, tables and clocks are passed as arguments, and every job is safe to rerun."""
