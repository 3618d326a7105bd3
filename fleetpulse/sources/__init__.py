"""Readers and writers of the fleet tables."""
