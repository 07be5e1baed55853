"""Readers and writers: raw exports, the stored warehouse and the dashboard extract."""
