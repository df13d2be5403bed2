"""Readers for tables, CSV exports and order data, and writers for result tables."""
