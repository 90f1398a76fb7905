"""Batch jobs. Each takes a session and paths, publishes its outputs as new versions, and returns its main result."""
