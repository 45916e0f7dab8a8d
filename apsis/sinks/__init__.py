"""Writers: the stored record table, rejects, the topic folder and connectors."""
