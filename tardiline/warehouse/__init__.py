"""Clean the delay history, join it to each day's schedule and weather, and build reports from it."""
