"""DataFrame-to-DataFrame operators the warehouse jobs are built from."""
