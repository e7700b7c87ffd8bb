"""Writers: table appends and versioned upserts, JDBC, messages, file exports."""
