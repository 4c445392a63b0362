"""Streaming jobs over the request feed (files of requests arriving over time)."""
