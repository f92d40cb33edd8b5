"""Batch jobs that write tables, datasets or responses to caller-specified paths."""
