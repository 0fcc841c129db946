"""Event recommendations, the main use case for the user segments."""
