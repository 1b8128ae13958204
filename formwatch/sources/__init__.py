"""Input scans, raw-to-silver cleaning and table writers."""
