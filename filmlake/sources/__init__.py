"""Readers and writers for raw tables, their delimited files, the stored model and updatable tables."""
