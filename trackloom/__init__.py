"""Spark jobs that turn crawled playlists and audio features into a catalog of tracks and genres."""

__version__ = "0.1.0"
