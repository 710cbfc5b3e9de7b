"""Data sources: landed files, table snapshots, a custom streaming source and a synthetic data generator."""
