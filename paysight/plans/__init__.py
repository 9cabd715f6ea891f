"""Salary-dashboard jobs composed from the generic operators."""
