"""Where job output goes: versioned Parquet tables, topic folders, JDBC tables and broker topics."""
