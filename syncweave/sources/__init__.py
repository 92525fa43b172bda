"""Table scans, landed-page decoding, registries and file sinks."""
