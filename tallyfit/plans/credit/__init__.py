"""Credit risk classification jobs for loan applications."""
