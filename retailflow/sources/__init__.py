"""Readers for the retail snapshot tables, the change log and the raw topics."""
