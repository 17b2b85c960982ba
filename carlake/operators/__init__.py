"""Transformations and reports over listing DataFrames."""
