"""Data lake file management: choosing and writing layouts, measuring their savings, and maintaining tables."""
