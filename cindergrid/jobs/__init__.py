"""Idempotent batch jobs that combine operators with reads and writes."""
