"""Batch jobs that write to the warehouse: loads, merges, the report and the nightly run."""
