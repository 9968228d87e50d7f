"""Readers and writers: landing files, the partitioned store, the lake and report files."""
