"""Reusable DataFrame steps: anchors, windows, joins, features and sketches."""
