"""I/O for datasets, topics, output tables and the shared work folder."""
