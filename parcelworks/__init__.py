"""Spark jobs for reporting, reconciliation and bulk repair of a parcel carrier's data stores."""

__version__ = "0.1.0"
