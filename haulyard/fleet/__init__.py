"""The truck register and its version history, shared by both domains."""
