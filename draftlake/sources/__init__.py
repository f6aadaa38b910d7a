"""Sources and sinks: raw Parquet tables, the typed store, snapshots, CSV export,
SQLite collector files and JDBC databases."""
