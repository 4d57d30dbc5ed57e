"""Stored results with incremental, idempotent updates: reapplying a load has no effect."""
