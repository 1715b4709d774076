"""Reports kept current while history tables arrive as streams."""
