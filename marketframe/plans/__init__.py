"""End-to-end jobs that read the market tables and return or write results."""
