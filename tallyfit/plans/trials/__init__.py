"""Analysis of A/B trials and their spend distributions."""
