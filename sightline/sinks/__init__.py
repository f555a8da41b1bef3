"""Exports: CSV/TSV, JSON lines, GeoJSON, KML and Darwin Core archives."""
