"""Readers for the input tables and writers for the tables this library keeps."""
