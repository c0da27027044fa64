"""Reports: dashboard metrics, plus extracts and exports for downstream tools."""
