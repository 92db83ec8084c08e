"""Reading the record tables and landing or snapshotting results."""
