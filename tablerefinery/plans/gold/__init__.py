"""Analytical tables and reports built on the silver layer."""
