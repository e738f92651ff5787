"""Results that are kept up to date while data arrives."""
