"""Read inputs and write tables, views and debug dumps."""
