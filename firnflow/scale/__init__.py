"""Utilities for computing exact results on skewed data."""
