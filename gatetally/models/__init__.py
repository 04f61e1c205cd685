"""Models trained on login history."""
