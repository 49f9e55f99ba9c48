"""epiweave: disease-surveillance analytics on Spark DataFrames.

The library turns raw feeds (weekly laboratory counts, outbreak bulletins, lookup files,
taxonomy records and saved service responses) into property-graph vertex and edge tables,
resolves names across vocabularies, traverses the graphs and scores weekly figures against a
seasonal baseline.  Every function takes and returns DataFrames; nothing is collected.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
