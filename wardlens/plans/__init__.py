"""Building blocks for query plans that stay balanced under key skew."""
