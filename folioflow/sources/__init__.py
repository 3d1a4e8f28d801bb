"""Readers, conformers and sinks for the app tables."""
