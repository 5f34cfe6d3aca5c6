"""End-to-end jobs over a data folder, loaders, and published views."""
