"""Reports for clients, finance and the on-call team."""
