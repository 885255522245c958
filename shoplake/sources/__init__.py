"""Schemas, readers and writers of the shop's tables."""
