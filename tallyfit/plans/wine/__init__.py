"""Regression, classification and clustering of laboratory analyses of wine."""
