"""Reading the platform's tables and sources, and the JSON lake."""
