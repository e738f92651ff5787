"""Generic relational building blocks used by the plans."""
