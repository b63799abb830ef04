"""Tables updated incrementally with Structured Streaming as input files arrive."""
