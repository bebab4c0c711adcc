"""Graph analytics: the transfer network, customer linkage and merchant entity resolution."""
