"""Structured Streaming jobs over arriving spectra files."""
