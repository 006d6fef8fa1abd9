"""Jobs that compose the operators with storage, and the named queries."""
