"""Readers and writers for input tables, landed text files, order files and job outputs."""
