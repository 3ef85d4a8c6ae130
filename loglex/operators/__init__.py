"""DataFrame operators. Each takes and returns a lazy DataFrame."""
