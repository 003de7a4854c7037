"""Inspect landed Excel workbooks and build silver tables from them."""
