"""Readers for landed data, the table store and exports."""
