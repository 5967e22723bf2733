"""DataFrame -> DataFrame transforms: cleaning, statistics, rankings, roll-ups."""
