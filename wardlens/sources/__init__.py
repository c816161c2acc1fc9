"""Reading input datasets and publishing results."""
