"""functions of regstream."""
