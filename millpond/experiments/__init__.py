"""Experiments that benchmark the sequenced job under load. Results depend on the cluster."""
