"""operators layer of weave."""
