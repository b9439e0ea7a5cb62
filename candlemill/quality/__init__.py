"""Data quality tests and audits, from the landing files to the marts."""
