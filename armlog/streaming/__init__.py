"""Incremental and streaming maintenance of the batch jobs' tables."""
