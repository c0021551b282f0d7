"""Readers for the order system's source tables and writers for job outputs."""
