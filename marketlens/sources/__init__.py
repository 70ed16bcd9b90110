"""Readers: typed table scans, raw indicator lines and landed API responses."""
