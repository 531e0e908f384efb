"""Structured Streaming equivalents of the nightly batch jobs."""
