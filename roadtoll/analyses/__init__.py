"""Analyses of the clean tables by severity, vehicle, location and time."""
