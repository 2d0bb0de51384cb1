"""Composite jobs built from the operators: monitoring runs, history views, scenarios."""
