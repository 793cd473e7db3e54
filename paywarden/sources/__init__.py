"""Readers and writers for the data lake's directories, files and catalog tables."""
