"""Readers and writers at the edges of the jobs (batch and streaming)."""
