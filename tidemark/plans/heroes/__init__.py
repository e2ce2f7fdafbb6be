"""Jobs and queries for the hero roster's keyed changelog topic."""
