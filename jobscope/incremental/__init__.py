"""Tables maintained incrementally from batch loads, which may be late, replayed or interrupted."""
