"""Audit landed files in the bronze layer and extract archives."""
