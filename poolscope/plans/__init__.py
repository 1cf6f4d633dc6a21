"""Core jobs: clean polls, load the store, analyse its history and run maintenance."""
