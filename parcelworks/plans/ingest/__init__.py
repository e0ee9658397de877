"""Jobs for database and file ingestion and for table maintenance."""
