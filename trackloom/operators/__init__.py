"""Domain-independent DataFrame operators that handle key skew."""
