"""Structured Streaming: monthly landings processed as they arrive."""
