"""Jobs: each reads the platform's tables from a warehouse folder, composes the
operators and returns (or lands) the result."""
