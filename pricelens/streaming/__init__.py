"""Structured Streaming jobs over the price topic and the behaviour feed."""
