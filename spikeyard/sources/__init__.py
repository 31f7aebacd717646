"""Readers for input tables and recording files, and storage for results."""
