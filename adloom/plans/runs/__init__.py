"""Analyses of the execution log: nightly runs, row volumes and failures."""
