"""Pipeline stages and the job entry points built on them."""
