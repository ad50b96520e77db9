"""Readers, calendar spines and writers."""
