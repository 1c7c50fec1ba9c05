"""Readers: typed tables, raw landed extract lines and CSV text files."""
