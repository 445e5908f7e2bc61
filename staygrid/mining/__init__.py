"""Data mining on listings and labels: similar listings, duplicates, bundles, segments and synonyms."""
