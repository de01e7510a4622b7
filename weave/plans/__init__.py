"""plans layer of weave."""
