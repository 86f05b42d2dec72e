"""Writers for tables, CSV outputs, GeoJSON layers and reports of rejected input."""
