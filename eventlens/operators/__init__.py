"""DataFrame -> DataFrame operators for tables and streams."""
