"""Reusable DataFrame operators: classification, banding, rollups, dedup, shares."""
