"""Inputs: the gzip CSV archive reader, file listings and lake tables by name."""
