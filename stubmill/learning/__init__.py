"""Machine learning models trained on marketplace history and evaluated on held-out data."""
