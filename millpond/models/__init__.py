"""Models trained on historical run logs."""
