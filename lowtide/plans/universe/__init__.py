"""Reports on the stock universe: index membership, sectors and issuer groups."""
