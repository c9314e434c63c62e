"""DataFrame-to-DataFrame operators: checks, change capture, history analytics."""
