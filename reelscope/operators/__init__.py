"""DataFrame operators: cleaning, ordering, checks, profiles, statistics and snapshot edits."""
