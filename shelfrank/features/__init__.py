"""The feature store: feature views, point-in-time retrieval, an online table, snapshots and monitoring."""
