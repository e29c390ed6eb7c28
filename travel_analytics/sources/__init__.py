"""Readers and writers for the log, the probe feed and the job outputs."""
