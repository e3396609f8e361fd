"""Reports on confirmed orders: timeline, sequence, channel and delivery."""
