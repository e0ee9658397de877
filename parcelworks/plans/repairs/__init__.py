"""Bulk repair jobs. They write change tables and outbox commands without calling services or modifying inputs."""
