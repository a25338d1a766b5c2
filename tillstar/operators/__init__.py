"""Warehouse-loading operators: pure functions from DataFrames to DataFrames."""
