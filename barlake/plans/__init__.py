"""Multi-step plans: layer builds with storage, point-in-time views, incremental refresh."""
