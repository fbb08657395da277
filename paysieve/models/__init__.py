"""Tree ensembles and dense networks: numerical routines, serialization and scoring."""
