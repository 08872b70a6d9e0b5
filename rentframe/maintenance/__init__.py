"""Jobs that validate, update and derive stored tables."""
