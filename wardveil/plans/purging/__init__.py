"""Purge jobs that remove all patients, erase selected patients, or retain only a subset."""
