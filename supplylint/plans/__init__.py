"""Query plans: the checks of each sheet, their suites and whole-submission jobs."""
