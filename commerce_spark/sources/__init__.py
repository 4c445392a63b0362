"""Readers for the shop's extracts and the versioned table store jobs write to."""
