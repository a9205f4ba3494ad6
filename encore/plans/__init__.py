"""Queries and jobs that bind the builders to input and output locations."""
