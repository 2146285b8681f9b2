"""Batch jobs that read from input locations and publish to a table store.

Each job returns its main result, read back from the store, and is safe to rerun after an
interruption at any point.
"""
