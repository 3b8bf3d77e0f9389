"""Jobs that load text and record files into typed tables, and write such files."""
