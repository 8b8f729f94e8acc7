"""Structured Streaming versions of the incremental parts of the job."""
