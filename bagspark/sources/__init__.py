"""Readers and writers: the project catalog, label tables, stores and result files."""
