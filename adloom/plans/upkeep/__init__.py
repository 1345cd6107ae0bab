"""Warehouse table maintenance: data quality, statistics, layout, encryption and transfer to a SQL database."""
