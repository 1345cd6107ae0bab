"""Pipelines that flatten raw ad report pages into CSV extracts."""
