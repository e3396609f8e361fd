"""Spark ML jobs for scoring and clustering buyers and orders."""
