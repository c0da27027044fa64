"""The end-to-end monthly batch pipeline: landed files, Bronze, quality-gated Silver and Gold."""
