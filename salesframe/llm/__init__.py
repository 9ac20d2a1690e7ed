"""Training-data jobs over text tables: scoring, deduplication, search, mixing and token output."""
