"""streaming of regstream."""
