"""Short queries for common on-call questions. Each has one or two steps and also demonstrates a reusable component.

The constant next to each lookup holds its reference SQL (DuckDB dialect), using the preset settings if it has any.
"""
