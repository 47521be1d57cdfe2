"""Structured Streaming versions of the load, the change alerts and the
snapshot."""
