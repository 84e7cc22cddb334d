"""Readers and writers: structured search log, raw JSON lines, packed group
matrices, and the text layouts of stage outputs."""
