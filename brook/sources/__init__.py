"""Readers and writers: text folders, landing feeds, broker logs and sinks."""
