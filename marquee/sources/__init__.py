"""Readers and writers: raw dumps, tab-separated text, stored tables, databases, message topics."""
