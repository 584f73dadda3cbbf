"""Scalable algorithms for otherwise expensive queries: distinct counts, quantiles and near-duplicate detection."""
