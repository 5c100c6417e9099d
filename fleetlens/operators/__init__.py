"""DataFrame operators: flatten, order, de-duplicate, sequence, roll up, enrich."""
