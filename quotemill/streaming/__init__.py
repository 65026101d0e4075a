"""Tables updated incrementally by Structured Streaming as quotes arrive."""
