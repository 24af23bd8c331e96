"""Structured Streaming versions of the hourly batch jobs, for lower-latency processing."""
