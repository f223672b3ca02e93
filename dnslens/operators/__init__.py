"""DataFrame-to-DataFrame operators over packets, events and the flat archive."""
