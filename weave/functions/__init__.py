"""functions layer of weave."""
