"""Dimensionality reduction and classification of infrared milk spectra."""
