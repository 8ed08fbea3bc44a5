"""Structured Streaming forms of the detector and the feed jobs."""
