"""Gold layer: a star schema with three dimensions and two fact tables, validated before publication."""
