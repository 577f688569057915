"""Batch write jobs: the full refresh, daily and weekly merges, and table publishing."""
