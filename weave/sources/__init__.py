"""sources layer of weave."""
