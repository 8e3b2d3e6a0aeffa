"""Sources: raw feed tables, CSV drop folders, and drop streams."""
