"""The sales feed: CSV files that partners deliver to a landing directory."""
