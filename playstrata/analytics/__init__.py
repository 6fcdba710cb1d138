"""Reports on songs, albums, artists and playlists."""
