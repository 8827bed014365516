"""Readers for input tables and delimited text, and writers for results and models."""
