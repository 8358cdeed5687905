"""Jobs that read the raw tables and compose the operators."""
