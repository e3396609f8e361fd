"""Batch reports, one package per business area."""
