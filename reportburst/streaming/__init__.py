"""Live monitoring of the delivery log with Structured Streaming."""
