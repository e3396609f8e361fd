"""Reports that segment customers by the conditions their medicines treat."""
