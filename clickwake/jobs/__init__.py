"""End-to-end jobs whose sources, targets and credentials are configured through settings."""
