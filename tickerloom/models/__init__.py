"""Models fitted to return panels, listings and quotes."""
