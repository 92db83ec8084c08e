"""Structured Streaming jobs over the record tables read as streams."""
