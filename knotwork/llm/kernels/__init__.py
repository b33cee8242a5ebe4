"""What the corpus operators compute inside a task, on one bounded batch of rows at a time."""
