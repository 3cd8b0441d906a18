"""Structured Streaming jobs. Each resumes from its checkpoint on restart and never drops late-arriving rows."""
