"""Reading raw tables and landing files, and writing warehouse layers."""
