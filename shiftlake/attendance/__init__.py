"""Reports on hours, punctuality and coverage, by department and by employee."""
