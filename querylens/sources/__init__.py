"""Reading inputs and stored model states, and writing model states."""
