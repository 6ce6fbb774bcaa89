"""Structured Streaming forms of the jobs, with checkpointed state.

Every streaming job takes its source, checkpoint and output paths as
arguments.  Restarting a job with the same checkpoint resumes it: sources
re-read only uncommitted offsets, and sinks are exactly-once (the file sink's
commit log, or per-batch folders overwritten on replay).
"""
