"""DataFrame-in, DataFrame-out operators: cleaning, star builds, checks, reports and more."""
