"""Migration phases: load, expand, contract, and their rollbacks."""
