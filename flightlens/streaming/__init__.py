"""Long-running streaming jobs over the live feed and recorder streams."""
