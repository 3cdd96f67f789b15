"""Warehouse layers and reports built from the operators."""
