"""Jobs that build maintenance tables and reports from a directory of source tables."""
