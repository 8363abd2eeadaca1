"""Find related tracks and playlists by shared membership, relinks and audio feature similarity."""
