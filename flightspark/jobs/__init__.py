"""Batch jobs that write to a store. Each job commits its writes atomically and is safe to rerun."""
