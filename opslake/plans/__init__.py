"""End-to-end jobs and analytical queries over landed and stored tables."""
