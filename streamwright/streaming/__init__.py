"""Running streaming queries and delivering their micro-batches."""
