"""Inputs: directory scans (batch or stream), listings, tables of paths."""
