"""Readers for source tables and files, and writers for fact tables and extracts."""
