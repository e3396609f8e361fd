"""Alerts that notify stores of their new orders."""
