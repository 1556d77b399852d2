"""Entity resolution for free-text sponsor and facility names."""
