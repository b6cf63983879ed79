"""Storage for job output: the shared work folder, batch tables and topics."""
