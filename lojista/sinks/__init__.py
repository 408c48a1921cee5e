"""Writers for published tables and exports."""
