"""Data products and analyses composed from the generic operators."""
