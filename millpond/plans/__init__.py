"""Job settings and the retention chain topology derived from them."""
