"""Structured Streaming versions of the ingest, digest and daily-summary jobs.

Each agrees with its batch form whatever the micro-batch boundaries, and
survives a stop and restart from its checkpoint.
"""
