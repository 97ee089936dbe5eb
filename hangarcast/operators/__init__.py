"""Reusable DataFrame transformations from which the jobs and queries are composed."""
