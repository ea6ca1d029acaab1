"""DataFrame-to-DataFrame operators. Column names are arguments where a caller
may want another table shape."""
