"""Reading raw tables and exported documents; writing zone tables."""
