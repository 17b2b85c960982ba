"""Load jobs that write tables, and job entry points over a data folder."""
