"""Sign-up funnels and coupon reports."""
