"""Writers for reports, archives and replaceable tables."""
