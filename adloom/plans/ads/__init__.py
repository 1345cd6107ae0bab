"""Performance reports for ads, campaigns and accounts."""
