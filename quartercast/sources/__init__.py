"""Source table readers and report storage."""
