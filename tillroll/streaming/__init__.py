"""Structured Streaming jobs over file sources. Each job resumes from a checkpoint stored with its output."""
