"""SCD Type 2 history of user locations and preferences, and point-in-time reports built on it."""
