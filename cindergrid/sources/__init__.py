"""Readers and writers for input tables, the landing folder, versioned tables, exports and databases."""
