"""Read-only data quality audits for delivered files and warehouse tables."""
