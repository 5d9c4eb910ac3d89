"""Readers and writers for input tables, blob stores, JSON Lines and stored datasets."""
