"""Semantic layer: shared metric definitions and the views that expose them over the fact tables."""
