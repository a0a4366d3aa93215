"""Network tables derived from the schedule: hops, running times and stop order."""
