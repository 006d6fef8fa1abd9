"""Scans, landed feeds and the warehouse storage layer."""
