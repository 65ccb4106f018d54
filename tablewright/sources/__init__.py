"""Readers, writers and input table schemas."""
