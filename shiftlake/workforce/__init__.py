"""Workforce reports: headcount, retention, employee history, reporting lines and identity resolution."""
