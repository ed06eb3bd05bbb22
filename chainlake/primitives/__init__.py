"""Domain-independent primitives that stay parallel under heavy key skew."""
