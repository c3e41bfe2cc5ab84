"""Readers and writers: the raw roster table, landed feed responses, sinks."""
