"""plans of regstream."""
