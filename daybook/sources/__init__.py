"""Data sources and sinks: table specs, the landing directory and the warehouse."""
