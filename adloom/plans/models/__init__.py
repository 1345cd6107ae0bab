"""Baseline models for detecting anomalies in ads, executions and transfers."""
