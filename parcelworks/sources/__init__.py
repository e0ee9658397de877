"""Schema definitions and readers for tables, documents, databases and operator-supplied files."""
