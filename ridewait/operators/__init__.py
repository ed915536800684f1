"""Reusable table operators, each a DataFrame -> DataFrame function."""
