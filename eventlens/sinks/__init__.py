"""Writers: files, labelled tables, JDBC upserts, Kafka topics and key-value hashes."""
