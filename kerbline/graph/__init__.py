"""The flight network as node and edge tables: loading, path finding, ranking and community detection."""
