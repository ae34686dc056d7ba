"""Batch jobs that keep stored tables up to date. Jobs take folder paths and table names as arguments."""
