"""Signals that flag an account or submission for audit. None of them proves misconduct."""
