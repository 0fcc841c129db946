"""Reports for the sales dashboard and for warehouse operations."""
