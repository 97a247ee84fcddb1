"""DataFrame operators: decoding, field flattening, constraints, keyed reduction."""
