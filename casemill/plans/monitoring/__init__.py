"""Data quality and job health checks, and the audit log of their results.

A data contract or SLA violation is a FAIL, while an anomaly is only a WARN. Every check starts from
the expected rows rather than the loaded rows, so that missing data also fails.
"""
