"""Sources: landed files, socket lines, topics, ordered replays and a custom stream source."""
