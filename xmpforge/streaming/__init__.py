"""Jobs over the catalog's change log read as a stream."""
