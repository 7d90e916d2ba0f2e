"""Structured Streaming jobs over the behaviour log, and landing of raw behaviour and sales data."""
