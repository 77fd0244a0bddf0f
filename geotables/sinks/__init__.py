"""Writers for BOM CSV, GeoJSON collections and layered products."""
