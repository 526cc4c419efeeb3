"""sources of regstream."""
