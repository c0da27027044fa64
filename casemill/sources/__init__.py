"""Readers for input tables and landing files, and storage for job outputs."""
