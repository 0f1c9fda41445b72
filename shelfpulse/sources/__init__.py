"""Readers for typed tables and for raw deliveries of any layout."""
