"""Reusable DataFrame building blocks: staging, versions, checks, metrics, marts,
ordered change sequences, hierarchies, graph components and model scoring."""
