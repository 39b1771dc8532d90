"""DataFrame operators: row numbering, lookups, profiles, repeats, graphs, fits."""
