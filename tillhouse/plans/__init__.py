"""Sales warehouse pipelines: staging, loading, validation, incremental updates and data marts."""
