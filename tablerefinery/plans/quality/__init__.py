"""Data quality checks, diagnostics and monitoring for the raw and silver layers."""
