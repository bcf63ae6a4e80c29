"""Analyses over the event logs, each a function of DataFrames and parameters."""
