"""Tick-based stream operators and Structured Streaming runners."""
