"""Readers of the input tables and streams, and writers of the stores."""
