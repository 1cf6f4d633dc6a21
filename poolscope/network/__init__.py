"""Graph analyses of the token network, with tokens as nodes and pools as edges."""
