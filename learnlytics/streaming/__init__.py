"""Jobs that read the click log as a stream and keep feature tables up to date."""
