"""operators of regstream."""
