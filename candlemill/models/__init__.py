"""Data models: staging, the fact table and the three marts."""
