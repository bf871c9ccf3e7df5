"""Incremental loads for the data mart: seven dimensions, a bridge table and two fact tables."""
