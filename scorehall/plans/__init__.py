"""Jobs that compose the operators and update stored tables."""
