"""Areas of calculator entries: parsing typed dimensions, exact areas, ranks and totals."""
