"""Ready-to-run jobs over an archive folder, and the numbered report catalog."""
