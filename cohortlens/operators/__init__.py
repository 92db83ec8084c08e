"""DataFrame -> DataFrame operators over the record tables."""
