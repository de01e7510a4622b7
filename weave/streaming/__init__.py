"""streaming layer of weave."""
