"""Load orchestration: validate the request, discover files, stage all tables, publish, report."""
