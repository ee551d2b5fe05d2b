"""Jobs that build, update and export the stored tables."""
