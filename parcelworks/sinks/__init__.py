"""Idempotent writers for reports, tables, ledgers and the command outbox."""
