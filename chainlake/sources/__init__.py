"""Data sources and sinks: explicit schemas, landing tables, node RPC responses and the transactional store."""
