"""The sales, lifecycle and authorship cubes, and their materialized aggregates."""
