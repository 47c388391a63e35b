"""Readers and writers: raw record lines, graph inputs, file formats and pipes."""
