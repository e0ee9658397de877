"""Reconciliation jobs that compare data across stores."""
