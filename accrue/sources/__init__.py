"""Sources and sinks: landed tables, raw exports, snapshots and published outputs."""
