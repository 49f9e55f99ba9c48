"""DataFrame-to-DataFrame operators: feeds, graph builders, traversals, name resolution,
taxonomy, service responses, seasonal scoring and panels."""
