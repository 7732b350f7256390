"""Reusable DataFrame operators of the stock-and-flow pipeline."""
