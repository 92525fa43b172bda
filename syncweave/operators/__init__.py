"""DataFrame-to-DataFrame operators: snapshots, windows, ads, star schema, reshaping."""
