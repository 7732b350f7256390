"""Inputs: landing log, typed movement lines, census, code tables and files."""
