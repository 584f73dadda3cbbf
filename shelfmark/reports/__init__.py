"""Catalog reports. ``core`` contains the eight dashboard reports; the other modules extend them."""
