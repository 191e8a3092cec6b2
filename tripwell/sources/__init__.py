"""Sources of monthly files: a folder, a web server or an archive of raw tables."""
