"""Schemas, table readers, landed-payload parsers and sinks."""
