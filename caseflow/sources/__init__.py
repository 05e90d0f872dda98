"""Typed table reads, the output store and delivery transports."""
