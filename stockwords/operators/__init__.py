"""DataFrame operators: records, dictionary, tokens, counts, index, reports, sketches."""
