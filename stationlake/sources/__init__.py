"""Readers and writers: archive files, message topics, the stored tables and exports."""
