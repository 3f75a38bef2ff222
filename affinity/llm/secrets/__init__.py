"""Detect and redact credentials using fixed rules, plus a character-level neural classifier for other candidates."""
