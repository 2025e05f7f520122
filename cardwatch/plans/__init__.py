"""Jobs: each reads the engine's tables from a folder and returns or stores a result."""
