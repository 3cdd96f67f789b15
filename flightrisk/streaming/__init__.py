"""Structured Streaming jobs that keep warehouse tables and views current."""
