"""Bronze layer: raw agency data stored as strings, with source file and row lineage for each value."""
