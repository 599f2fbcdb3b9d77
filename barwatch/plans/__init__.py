"""Jobs over a data folder: each reads the landed tables and returns one DataFrame."""
