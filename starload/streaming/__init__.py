"""Structured Streaming versions of the loads and their running reports."""
