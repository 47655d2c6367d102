"""Operators: functions from DataFrames to DataFrames, one module per area of the ledger."""
