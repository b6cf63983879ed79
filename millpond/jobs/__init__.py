"""End-to-end jobs that read input, manage state and write output."""
