"""Live jobs on Structured Streaming."""
