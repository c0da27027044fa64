"""Silver layer: cleaned, typed and validated rows, published per agency after passing a quality gate."""
