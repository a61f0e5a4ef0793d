"""Batch jobs that chain sources and operators and store their results."""
