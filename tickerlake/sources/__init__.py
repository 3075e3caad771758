"""Sources and sinks: listing pages, landed archives and payloads, the lake, CSV."""
