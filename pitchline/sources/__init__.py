"""Readers of the project's inputs: landed tables, the score topic, the API feed and the
current-state database table."""
