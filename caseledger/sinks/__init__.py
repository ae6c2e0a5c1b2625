"""Writers: JSON lines, per-key JSON documents, object stand-ins and JDBC."""
