"""Readers for warehouse tables, paginated JSON reports and staged CSV lines."""
