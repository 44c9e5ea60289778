"""Warehouse jobs. They accept DataFrames or tables, so they are storage-agnostic and composable."""
