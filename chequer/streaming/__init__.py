"""Structured Streaming versions of the lap builds."""
