"""Batch jobs that read input data, run several analyses and write the results."""
