"""Readers and writers for vendor responses, landing files, stored tables and exports."""
