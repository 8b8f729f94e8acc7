"""Whole-job plans assembled from the operators."""
