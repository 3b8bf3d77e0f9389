"""Readers and writers: input tables, text files, records, vocabularies, models and job outputs."""
