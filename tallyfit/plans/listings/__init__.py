"""Jobs that profile and reshape raw short-term rental listings."""
