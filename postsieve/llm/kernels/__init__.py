"""Array code that tasks run on one block of texts at a time."""
