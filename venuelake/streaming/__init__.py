"""Structured Streaming jobs. Each resumes from its checkpoint and stops after processing all available input."""
