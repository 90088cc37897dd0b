"""Readers for the capture tables, directories of saved files and the category CSV format."""
