"""Readers and writers: input tables, the landing area, named text files and report outputs."""
