"""Queries and jobs wired from input tables to operators."""
