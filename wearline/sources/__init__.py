"""Read input tables and text files, and persist tables, logs and documents to shared storage."""
