"""Transformations of hourly rows and patient tables."""
