"""Monitoring for inbound feed files: control totals, transfers and loads."""
