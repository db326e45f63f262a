"""Reusable DataFrame transformations for building reports and jobs."""
