"""Analytics implemented as DataFrame-to-DataFrame transformations."""
