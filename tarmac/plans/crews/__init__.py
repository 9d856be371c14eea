"""Employee loads, crew assignment, and reports on crew composition and cost."""
