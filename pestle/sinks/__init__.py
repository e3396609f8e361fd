"""Sinks that publish results atomically, so readers never see a partial run."""
