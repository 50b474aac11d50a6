"""Readers for landed responses and snapshot tables."""
