"""DataFrame -> DataFrame operators of the gazetteer."""
