"""DataFrame transformations. Extra input columns are passed through unchanged."""
