"""Structured Streaming versions of the order, payment and clickstream views."""
