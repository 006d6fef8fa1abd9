"""DataFrame operators: quality checks, star-schema load, views and reports."""
