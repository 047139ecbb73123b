"""Reading, writing and ingesting tables and stage bundles."""
