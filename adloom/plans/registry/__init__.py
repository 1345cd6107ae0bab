"""The process registry: definition export and deployment, completion watermarks and table lineage."""
