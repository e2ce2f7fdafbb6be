"""Word counts over a stream of free text."""
