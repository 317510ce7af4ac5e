"""Table builders, analytics and end-to-end jobs over the music-streaming feeds."""
