"""End-to-end jobs over a folder of shop tables."""
