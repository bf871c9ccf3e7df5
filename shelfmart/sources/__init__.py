"""Readers for source extracts and storage for the tables built from them."""
