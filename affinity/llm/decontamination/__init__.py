"""Finding benchmark questions in a corpus, also with other numbers, names and units. No Python runs in its tasks."""
