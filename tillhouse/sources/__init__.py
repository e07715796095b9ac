"""I/O for landing folders, stored tables, scratch space and the catalog."""
