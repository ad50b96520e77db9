"""Generic DataFrame operators; they know nothing about mining."""
