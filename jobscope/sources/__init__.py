"""Sources and sinks: landed tables, snapshots, the versioned pool and marts."""
