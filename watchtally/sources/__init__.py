"""Readers and writers: input tables, stored tables, topics, serving stores and documents."""
