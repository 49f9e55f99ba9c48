"""Readers for the raw feeds and lookups, and sinks for stored results."""
