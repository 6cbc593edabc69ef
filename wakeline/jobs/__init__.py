"""Batch jobs that write to storage. Each takes its inputs and output locations as arguments."""
