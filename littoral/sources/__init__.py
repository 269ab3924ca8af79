"""Readers and writers of the system's inputs and outputs."""
