"""DataFrame-to-DataFrame operators: audit, cleaning, star schema, aggregates, questions, hierarchy."""
