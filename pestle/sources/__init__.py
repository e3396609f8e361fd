"""Readers for the pharmacy's source tables."""
