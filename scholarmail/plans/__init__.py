"""Jobs that run whole plans: building the stored fact, the full report run and the named queries."""
