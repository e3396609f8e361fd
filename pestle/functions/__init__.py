"""Column expressions for timestamps, money, labels, delivery slots, strings and arrays."""
