"""Data quality reports on records dropped during loads and errors in the raw data."""
