"""Readers and writers: tables, landing folders and the event topic."""
