"""DataFrame transformations shared across reports."""
