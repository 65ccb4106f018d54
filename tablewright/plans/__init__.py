"""Transforms, reports and batch jobs, with one module per business domain."""
