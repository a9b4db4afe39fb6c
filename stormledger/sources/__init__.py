"""Readers of landed inputs and writers of built tables."""
