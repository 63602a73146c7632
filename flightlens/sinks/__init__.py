"""Append-only, idempotent writers for keyed tables and alert feeds."""
