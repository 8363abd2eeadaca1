"""Reports on crawls, lookups, audio features, playlists and genres."""
