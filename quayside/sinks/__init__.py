"""Load destinations: tables, their catalog entries, the reject store and the archive."""
