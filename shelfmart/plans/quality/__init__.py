"""Detect, quarantine and release invalid source rows before they are loaded into the mart."""
