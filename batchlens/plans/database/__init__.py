"""Table import from and export to a relational database."""
