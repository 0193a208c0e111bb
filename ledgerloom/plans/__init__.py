"""Plans: how jobs are run (joins safe against hot keys, writes, restarts, batches)."""
