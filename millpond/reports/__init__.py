"""Reports over the logs of past runs."""
