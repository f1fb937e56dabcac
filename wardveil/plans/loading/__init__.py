"""Bulk loads from uploaded CSV files. Every row gets a load status, and none is loaded twice."""
