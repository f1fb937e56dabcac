"""Full database transfers: snapshots, restores, and copies to and from live SQL databases."""
