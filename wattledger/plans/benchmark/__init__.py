"""Energy benchmark jobs: monthly snapshots, score history, rankings and model lineage."""
