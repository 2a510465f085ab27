"""Incremental processing: skip work a previous run already stored."""
