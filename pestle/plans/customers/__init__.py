"""Reports on buyers: first orders, segments, churn and contact lists."""
