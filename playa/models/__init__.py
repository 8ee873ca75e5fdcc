"""Drought index and county climate models."""
