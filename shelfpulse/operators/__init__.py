"""Composable DataFrame-to-DataFrame transformations."""
