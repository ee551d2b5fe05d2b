"""The stock screen and related per-ticker views."""
