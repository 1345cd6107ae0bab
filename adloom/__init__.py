"""Spark jobs that load paginated ad reports into warehouse tables and monitor those loads."""

__version__ = "0.1.0"
