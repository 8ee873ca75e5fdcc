"""Batch jobs that write to the lakehouse. They raise on failure and are idempotent unless documented otherwise."""
