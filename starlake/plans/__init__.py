"""Warehouse models, reports and monitors assembled from the operators."""
