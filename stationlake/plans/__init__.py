"""Dashboard panels and reports composed from the operators."""
