"""Incremental updates to the sales fact table and its summary mart."""
