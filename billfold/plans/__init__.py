"""Table specifications, reports and whole jobs."""
