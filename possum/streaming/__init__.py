"""Structured Streaming jobs that keep facts and live reports current as exports land."""
