"""Warehouse models: staging views, two intermediate tables and six marts."""
