"""The pipeline under Structured Streaming."""
