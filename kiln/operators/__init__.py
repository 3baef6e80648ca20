"""DataFrame-to-DataFrame operators: joins, aggregates, ordering, layout, cells, documents and search."""
