"""Writers: managed tables, clustered layouts, bulk-load text and JDBC."""
