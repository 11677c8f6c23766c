"""Continuous maintenance of the layers from streams of landed fetches and responses."""
