"""Structured Streaming jobs over message topics: decoding, quarantine, deduplication, counts, scoring."""
