"""Structured Streaming jobs over the feeds: continuous ingest, running weekly totals,
bulletin de-duplication and graph upserts.  Each keeps its progress and state in a
checkpoint and writes its sink so that a restart neither loses nor repeats a line."""
