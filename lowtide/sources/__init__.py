"""Readers that parse landed files, payloads and pages into typed rows."""
