"""Graph analytics on accounts and sales: identity resolution, resale chains and seller influence."""
