"""Sources and sinks: declared schemas, table readers, landed API payloads, file formats."""
