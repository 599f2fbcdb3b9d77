"""Readers and writers for landed, bronze and silver tables."""
