"""Exploratory analysis: distributions, rankings, completeness and pivots, singly or as a report."""
