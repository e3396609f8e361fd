"""Maintenance jobs for stored tables and published results."""
