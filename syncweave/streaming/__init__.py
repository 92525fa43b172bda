"""Structured Streaming versions of the incremental jobs.

Each job reads a landed table as a stream, keeps its progress in a
checkpoint below the session's shared folder and publishes results so
that a restart neither loses nor repeats rows.
"""
