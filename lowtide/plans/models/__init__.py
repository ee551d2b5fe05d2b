"""Statistical models fitted to the stored tables."""
