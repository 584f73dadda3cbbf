"""Merge staged rows into individual tables, quarantining invalid rows instead of rejecting the whole batch."""
