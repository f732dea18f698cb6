"""Writers for published outputs and incrementally updated tables."""
