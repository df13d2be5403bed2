"""Analytical operators that take and return DataFrames.

``lines`` always refers to purchase lines with at least ``member_id``, ``purchase_date`` and ``item``. All three
are nullable, and duplicate rows count as separate units. Item names are compared exactly and sorted by code point.
"""
