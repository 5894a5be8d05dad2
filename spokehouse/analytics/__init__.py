"""Analytical queries on the silver and gold tables, written as DataFrame transformations."""
