"""Table operators: parsing, encoding, dictionaries, features, clustering and classifiers."""
