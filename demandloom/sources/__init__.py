"""Readers and writers for the landing zone, fixed-width files, the three stored tables and the mart."""
