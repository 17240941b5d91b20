"""Readers and writers: input tables, patient files, CSV exports and stored tables."""
