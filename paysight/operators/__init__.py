"""Generic DataFrame operators: cleaning, facets, lookups, summaries, ranking,
de-duplication and validation. Column names are parameters."""
