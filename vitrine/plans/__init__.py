"""Logical plans of the warehouse: builders, measures, reports, checks and profiles."""
