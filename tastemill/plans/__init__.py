"""Batch jobs that read input, compose operators and publish the results to a store."""
