"""Loading extracts as they land, with Structured Streaming."""
