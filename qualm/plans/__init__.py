"""End-to-end jobs and the ready-made queries over a data folder."""
