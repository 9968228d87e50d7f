"""Batch jobs that write data: loads, merges, compaction and report publishing."""
