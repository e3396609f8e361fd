"""Call lists of abandoned carts."""
