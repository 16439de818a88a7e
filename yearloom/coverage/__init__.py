"""Coverage checks for the runs, regions and variables in the database and the data products."""
