"""Tables updated incrementally by Structured Streaming, with no limit on event lateness."""
