"""Service operations: schedules, trips, deviations, accidents and driver incidents."""
